"""Check that each payment is released once, on the first day its order and customer are known. All data is synthetic."""

from datetime import date

import pytest

from tenderlake.session import session_options
from tenderlake.sinks.folders import VersionedFolder
from tenderlake.sinks.incremental import BucketedLog
from tenderlake.streaming.payment_matching import (
    PaymentMatching,
    stream_payment_matching,
)
from tests.compare import LARGE_DATA_OPTIONS, assert_rows
from tests.lakes import as_table, make_customer, make_order, make_payment, write_lake
from tests.test_streaming import deliver


def day(day_of_month):
    return date(2025, 3, day_of_month)


def deliver_and_run(job, input_dir, **rows_by_source):
    for source in job.sources:
        deliver(input_dir, source, as_table(source, rows_by_source.get(source, [])))
    job.run(str(input_dir))


def test_payment_uses_values_as_of_first_match_date(spark, tmp_path):
    # The order changes to a lower customer_id on day 4, but that customer is not exported until day 7.
    lake = write_lake(
        tmp_path,
        orders=[
            make_order("o", "c2", loaded=day(2)),
            make_order("o", "c1", loaded=day(4)),
            make_order("anon", None, loaded=day(1)),
        ],
        customers=[
            make_customer("c2", "first", loaded=day(3)),
            make_customer("c1", "moved", loaded=day(7)),
            make_customer("c1", "outranked", loaded=day(8)),
            make_customer("c1", "corrected", loaded=day(9)),
            make_customer("", None, loaded=day(2)),
        ],
        order_payments=[
            make_payment("o", "1", loaded=day(load_day)) for load_day in (1, 4, 4, 8, 9)
        ]
        + [
            make_payment(order_id, "1", loaded=day(1))
            for order_id in ("anon", "never", "", None)
        ],
    )
    expected = [
        ("o", day(1), day(3), "first"),
        *[("o", day(4), day(7), "moved")] * 2,
        ("o", day(8), day(8), "moved"),
        ("o", day(9), day(9), "corrected"),
        ("anon", day(1), day(2), ""),
        ("never", day(1), None, None),
    ]
    matched_df = stream_payment_matching(spark, lake)
    assert_rows(
        matched_df.select(
            "order_id", "load_date", "released_date", "customer_unique_id"
        ),
        expected,
    )


def test_payments_are_released_exactly_once_after_interrupted_close(
    spark, tmp_path, monkeypatch
):
    job_dir = str(tmp_path / "it's a job")
    input_dir = tmp_path / "inbox"
    job = PaymentMatching(spark, job_dir)
    deliver_and_run(
        job,
        input_dir,
        order_payments=[
            make_payment("o1", "1", loaded=day(1)),
            make_payment("o2", "2", loaded=day(1)),
        ],
        orders=[make_order("o1", "c", loaded=day(1))],
        customers=[make_customer("c", "old", loaded=day(1))],
    )
    assert job.released().isEmpty()

    def interrupt_write(*_):
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "write", interrupt_write)
        job.close()
    assert job.read().count() == 2

    job = PaymentMatching(spark, job_dir)
    deliver_and_run(
        job,
        input_dir,
        orders=[make_order("o2", "c", loaded=day(2))],
        customers=[make_customer("c", "new", loaded=day(2))],
    )
    assert_rows(job.waiting().select("order_id"), [("o2",)])
    job.close()
    job.close()
    released_df = job.released().select("order_id", "customer_unique_id", "batch_id")
    assert_rows(released_df, [("o1", "old", 1), ("o2", "new", 3)])


def test_bucketed_log_lookup_does_not_shuffle_logged_rows(spark, tmp_path, capsys):
    log = BucketedLog(spark, str(tmp_path / "log"), "id")
    log.append(spark.range(100).selectExpr("id", "'a' AS payload"), 0)
    with session_options(
        spark, LARGE_DATA_OPTIONS | {"spark.sql.shuffle.partitions": "7"}
    ):
        for _ in range(2):
            log.append(spark.range(50, 150).selectExpr("id", "'b' AS payload"), 1)
        counts_df = (
            log.rows_of(spark.range(0, 200, 60)).groupBy("id").agg({"payload": "count"})
        )
        counts_df.explain()
        assert "Bucketed: true" in capsys.readouterr().out
        assert_rows(counts_df, [(0, 1), (60, 2), (120, 1)])
