"""Streaming jobs match their reference SQL regardless of how the input is batched or where they are interrupted."""

from collections import Counter
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tenderlake.sinks import folders
from tenderlake.sinks.incremental import KeyedTable
from tenderlake.sources.lake import open_lake
from tenderlake.streaming.alerts import HighValueAlerts, UnmatchedPayments
from tenderlake.streaming.arrivals import DropLanding, stream_ingest_csv_drops
from tenderlake.streaming.hourly_orders import HourlyOrders
from tenderlake.streaming.payment_matching import PaymentMatching
from tenderlake.streaming.replay import replay
from tenderlake.streaming.totals import (
    CustomerValue,
    DailyStateRevenue,
    PaymentMethodTotals,
)
from tests.compare import assert_rows, run_sql_definition
from tests.deliveries import read_accepted_files, make_complete_delivery, write_drops
from tests.lakes import as_table, make_customer, make_order, make_payment, write_lake

JOBS = {
    "stream_payment_method_totals": PaymentMethodTotals,
    "stream_daily_state_revenue": DailyStateRevenue,
    "stream_customer_value": CustomerValue,
    "stream_hourly_orders": HourlyOrders,
    "stream_high_value_alerts": HighValueAlerts,
    "stream_unmatched_payments": UnmatchedPayments,
    "stream_payment_matching": PaymentMatching,
}

# Split points for each stream, as fractions of its rows. Splits fall mid-day, and the leading stream varies by batch.
SPLIT_FRACTIONS = {
    "order_payments": (0, 0.45, 0.5, 1),
    "orders": (0, 0.2, 0.85, 1),
    "customers": (0, 0.6, 0.7, 1),
}


def deliver(inbox, source, table):
    source_dir = inbox / source
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, source_dir / f"{len(list(source_dir.iterdir()))}.parquet")


def run_and_fail_before_commit(job, inbox):
    """Run the job and fail it after a micro-batch is applied but before Spark commits it to the checkpoint."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.run(str(inbox))


@pytest.mark.parametrize("name", JOBS)
def test_interrupted_job_resumes_without_data_loss_or_duplicates(
    spark, odd_lake, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(KeyedTable, "compact_every", 2)
    job_cls, inbox = JOBS[name], tmp_path / "inbox"
    lake_args = [odd_lake] if job_cls in (DailyStateRevenue, CustomerValue) else []
    make_job = partial(job_cls, spark, str(tmp_path / "job"), *lake_args)

    job = make_job()
    for batch_idx in range(3):
        for source in job_cls.sources:
            table = pq.read_table(f"{odd_lake}/raw_{source}.parquet").sort_by(
                "load_date"
            )
            start, end = (
                int(fraction * len(table))
                for fraction in SPLIT_FRACTIONS[source][batch_idx : batch_idx + 2]
            )
            deliver(inbox, source, table[start:end])
        if batch_idx == 1:
            run_and_fail_before_commit(job, inbox)
            job = make_job()
        else:
            job.run(str(inbox))
    if job_cls in (UnmatchedPayments, PaymentMatching):
        job.close()
    assert_rows(job.read(), run_sql_definition(name, odd_lake))


@pytest.mark.parametrize(
    "name", ["stream_daily_state_revenue", "stream_customer_value"]
)
def test_payment_arriving_before_its_order_is_counted_once(spark, tmp_path, name):
    payments = [
        make_payment("late", "7"),
        make_payment("o1", "1"),
        make_payment("never", "9"),
        make_payment("late", "2", "voucher"),
    ]
    base_tables = {"customers": [make_customer("c1", "u1")], "order_payments": payments}
    lake = write_lake(tmp_path / "lake", orders=[make_order("o1", "c1")], **base_tables)
    inbox = tmp_path / "inbox"
    make_job = partial(JOBS[name], spark, str(tmp_path / "job"), lake)

    def ingest_and_get_total(job, *rows):
        deliver(inbox, "order_payments", as_table("order_payments", rows))
        job.run(str(inbox))
        return sum(job.read().toArrow()["total_payment_value"].to_pylist())

    initial_job = make_job()
    assert ingest_and_get_total(initial_job, *payments[:2]) == 1
    write_lake(
        tmp_path / "lake",
        orders=[make_order("o1", "c1"), make_order("late", "c1")],
        **base_tables,
    )
    assert ingest_and_get_total(initial_job, payments[2]) == 8
    assert ingest_and_get_total(make_job(), payments[3]) == 10
    assert_rows(make_job().read(), run_sql_definition(name, lake))


def test_backlog_is_processed_in_batches_and_summary_updates_atomically(
    spark, tmp_path, monkeypatch
):
    job = PaymentMethodTotals(spark, str(tmp_path / "job"))
    inbox = tmp_path / "inbox"
    observed_counts = []
    job.batch_bytes, original_replace_folder = 1, folders.replace_folder

    def replace_folder_and_read_mid_write(df, path, partition_by):
        original_replace_folder(spark.range(0), path)
        observed_counts.append([row.payments for row in job.read().collect()])
        original_replace_folder(df, path, partition_by)

    monkeypatch.setattr(folders, "replace_folder", replace_folder_and_read_mid_write)
    for _ in range(3):
        deliver(
            inbox,
            "order_payments",
            as_table("order_payments", [make_payment("o1", "5")]),
        )
    job.run(str(inbox))
    assert observed_counts == [[], [1], [2]] and job.read().first().payments == 3


def test_replay_splits_large_table_into_multiple_batches(spark, tmp_path):
    job = PaymentMethodTotals(spark, str(tmp_path))
    job.batch_bytes = 20
    payments = [
        make_payment("o1", "5", loaded=date(2025, 1, day)) for day in range(1, 6)
    ]
    replay(job, spark.createDataFrame(as_table("order_payments", payments)))
    assert (
        len(list(tmp_path.glob("checkpoints/main/commits/[0-9]")))
        == job.read().first().payments
        == 5
    )


def test_hourly_orders_quarantines_bad_rows_and_tolerates_future_timestamps(
    spark, tmp_path
):
    job = HourlyOrders(spark, str(tmp_path / "job"))
    inbox = tmp_path / "inbox"
    first_batch = [
        make_order("o1", "c1"),
        make_order("ahead", "c1", "2099-01-01 00:30:00"),
        make_order(None, "c1"),
        make_order("o2", "c1", "?"),
    ]
    second_batch = [
        make_order(order_id, "c2", loaded=date(2025, 1, 17))
        for order_id in ("o1", "o3")
    ]
    third_batch = [
        make_order("o4", "c1", loaded=date(2025, 1, 17)),
        make_order("o5", "c1", loaded=date(2025, 1, 18)),
    ]
    for rows in (first_batch, second_batch, third_batch):
        deliver(inbox, "orders", as_table("orders", rows))
        job.run(str(inbox))

    assert_rows(
        job.read().drop("window_end"),
        [(datetime(2025, 1, 10, 12), 3), (datetime(2099, 1, 1), 1)],
    )
    quarantined_df = spark.read.parquet(f"{job.folder}/set_aside").select(
        "order_id", "reason"
    )
    assert_rows(
        quarantined_df,
        [(None, "no_order_id"), ("o2", "no_purchase_time"), ("o5", "late")],
    )


def test_unmatched_payment_is_reported_only_after_order_stream_passes_deadline(
    spark, tmp_path
):
    job = UnmatchedPayments(spark, str(tmp_path / "job"))
    inbox = tmp_path / "inbox"
    deliver(
        inbox,
        "order_payments",
        as_table(
            "order_payments",
            [make_payment("just in time", "1"), make_payment("missed", "2")],
        ),
    )
    deliver(
        inbox,
        "orders",
        as_table("orders", [make_order("other", "c1", loaded=date(2025, 1, 18))]),
    )
    job.run(str(inbox))
    assert job.read().isEmpty()
    job.close()
    assert job.read().count() == 2

    late_orders = [
        make_order("just in time", "c1", loaded=date(2025, 1, 18)),
        make_order("missed", "c1", loaded=date(2025, 1, 19)),
    ]
    deliver(inbox, "orders", as_table("orders", late_orders))
    job.run(str(inbox))
    assert_rows(job.read().select("order_id"), [("missed",)])


def test_csv_drop_is_buffered_until_complete_and_ingested_exactly_once(spark, tmp_path):
    make_job = partial(DropLanding, spark, str(tmp_path / "job"))
    inbox = tmp_path / "inbox"
    files = make_complete_delivery(orders=b"Order Id\n007\n008\n")
    partial_drop = {"orders.csv": files.pop("orders.csv")}

    write_drops(inbox / "csv_drops/first", {1: partial_drop, 2: partial_drop})
    make_job().run(str(inbox))
    assert make_job().read().isEmpty()

    write_drops(inbox / "csv_drops/second", {1: files})
    run_and_fail_before_commit(make_job(), inbox)
    new_schema_drop = make_complete_delivery(orders=b"note,order_id\nrush,009\n")
    write_drops(
        inbox / "csv_drops/third",
        {1: {"mql.csv": b"mql_id\n", **partial_drop}, 3: new_schema_drop},
    )
    job = make_job()
    job.run(str(inbox))

    assert_rows(
        job.read().filter("table_name IN ('orders', 'mql')"),
        [("orders", 2, 3), ("mql", 1, 0)],
    )
    orders_df = open_lake(spark, job.lake_dir)["orders"].select("order_id", "note")
    assert_rows(orders_df, [("007", None), ("008", None), ("009", "rush")])
    assert_rows(
        job.report(),
        [(2, "customers.csv, order_payments.csv, order_items.csv, geolocation.csv")],
    )


@pytest.mark.parametrize("lake", ["odd_lake", "empty_lake"])
def test_streaming_ingestion_matches_batch_file_and_record_counts(spark, request, lake):
    drops_dir = request.getfixturevalue(lake)
    file_counts, record_counts = Counter(), Counter()
    for (_, table), file in read_accepted_files(drops_dir).items():
        file_counts[table] += 1
        record_counts[table] += len(file.records)
    assert_rows(
        stream_ingest_csv_drops(spark, drops_dir),
        [(table, file_counts[table], record_counts[table]) for table in file_counts],
    )


def test_backfilled_job_continues_with_live_input(spark, tmp_path):
    job = PaymentMethodTotals(spark, str(tmp_path / "job"))
    inbox = tmp_path / "inbox"
    one_payment = as_table("order_payments", [make_payment("o1", "5")])
    replay(job, spark.createDataFrame(one_payment))
    deliver(inbox, "order_payments", one_payment)
    [query] = job.start(str(inbox), processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read(), [("credit_card", "No installment", 2, 10.0, 5.0)])


def test_replay_rejects_job_with_existing_checkpoints(spark, odd_lake, tmp_path):
    (tmp_path / "checkpoints").mkdir()
    with pytest.raises(FileExistsError, match="twice"):
        replay(
            PaymentMethodTotals(spark, str(tmp_path)),
            open_lake(spark, odd_lake)["order_payments"],
        )
