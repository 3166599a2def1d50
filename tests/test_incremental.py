"""Tests for incremental table updates, including recovery from interrupted runs."""

from collections import Counter
from datetime import date

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, xxhash64

from tenderlake.errors import MissingInputError
from tenderlake.functions.money import sum_measures
from tenderlake.marts.schemas import ORDER_PAYMENTS
from tenderlake.plans.customer_updates import (
    MergedCustomerMart,
    customer_mart_incremental_merge,
)
from tenderlake.plans.latest_orders import LatestOrders
from tenderlake.plans.payment_updates import (
    MonthlyPaymentMart,
    order_mart_incremental_refresh,
)
from tenderlake.session import session_options, create_small_df
from tenderlake.sinks.incremental import KeyedTable, PartitionedTable
from tenderlake.sinks.scratch import materialize_bucketed
from tenderlake.sources.lake import open_lake, raw_table_path
from tenderlake.sources.manifest import MART_INPUT_COLUMNS
from tests.compare import assert_rows, run_sql_definition, to_tuples
from tests.lakes import (
    COLUMNS,
    make_customer,
    make_item,
    make_order,
    make_payment,
    write_lake,
)
from tests.metrics import measured

SINCE = date(2025, 12, 1)
LATER = date(2025, 12, 5)
MARTS = [
    (MonthlyPaymentMart, "order_payments_mart"),
    (MergedCustomerMart, "customer_value_mart"),
]


def stop(*_):
    raise InterruptedError


def parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def test_keyed_table_merge_is_idempotent_across_replays_and_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "compact_every", 3)
    schema = "total bigint, key string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    expected = Counter()
    assert table.read().isEmpty()
    for batch_id, keys in enumerate(["ab", "bc", "", "cd", "a", "ae", "b"]):
        changes_df = create_small_df(spark, [(1, key) for key in keys], schema)
        for _ in range(2 if batch_id in (0, 3, 4) else 1):
            table.merge(
                changes_df,
                lambda df: df.groupBy("key").agg(*sum_measures("total")),
                batch_id,
            )
        expected.update(keys)
        assert_rows(table.read(), [(total, key) for key, total in expected.items()])
    assert len(list(tmp_path.iterdir())) == 4


def test_only_specified_partitions_are_replaced_or_cleared(spark, tmp_path):
    schema = "value int, month string"
    table = PartitionedTable(spark, str(tmp_path), schema, "month")
    table.overwrite(
        create_small_df(spark, [(1, "kept"), (2, "replaced"), (3, "emptied")], schema)
    )
    table.replace_partitions(
        ["replaced", "emptied"],
        create_small_df(spark, [(4, "replaced"), (5, "kept")], schema),
    )
    assert_rows(table.read(), [(1, "kept"), (4, "replaced")])
    table.replace_partitions(
        ["replaced", "emptied"], table.clustered(table.read().filter("value < 0"))
    )
    assert_rows(table.read(), [(1, "kept")])
    assert table.in_doubt() == []


def test_join_does_not_shuffle_bucketed_side(spark, capsys):
    bucketed_df = materialize_bucketed(
        spark.range(100).withColumn("square", col("id") ** 2), "id"
    )
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(3).join(bucketed_df, "id")
        joined_df.explain()
        assert capsys.readouterr().out.count("Exchange") == 1
        assert_rows(joined_df, [(0, 0.0), (1, 1.0), (2, 4.0)])
    assert not spark.catalog.listTables("default")


@pytest.mark.parametrize("lake", ["odd_lake", "empty_lake"])
def test_incremental_payment_mart_matches_full_build(spark, tmp_path, request, lake):
    lake_dir = request.getfixturevalue(lake)
    result_df = order_mart_incremental_refresh(spark, lake_dir, str(tmp_path))
    initial = run_sql_definition("order_payments_mart", lake_dir, SINCE)
    final = run_sql_definition("order_payments_mart", lake_dir)
    assert_rows(MonthlyPaymentMart(spark, str(tmp_path)).read(), final)

    expected = []
    for month in {
        *initial["order_purchase_month"].to_pylist(),
        *final["order_purchase_month"].to_pylist(),
    }:
        old, new = (
            table.filter(pc.field("order_purchase_month") == month).to_pylist()
            for table in (initial, final)
        )
        replaced = Counter(tuple(row.values()) for row in old) - Counter(
            tuple(row.values()) for row in new
        )
        old_total, new_total = (
            float(sum(row["payment_value"] for row in rows)) for rows in (old, new)
        )
        high_value_count = sum(row["high_value_order_flag"] for row in new)
        expected.append(
            (
                month,
                len(old),
                old_total,
                len(new),
                new_total,
                high_value_count,
                replaced.total(),
            )
        )
    assert_rows(result_df, expected)


def test_update_rewrites_only_changed_partitions_and_drops_empty_ones(spark, tmp_path):
    lake_dir = write_lake(
        tmp_path / "lake",
        orders=[
            make_order("o1", "c1"),
            make_order("o1", "c1", loaded=LATER),
            make_order("late", "c1", "2025-03-01", loaded=LATER),
        ],
        order_payments=[make_payment("o1", "10"), make_payment("late", "20")],
    )
    raw = open_lake(spark, lake_dir)
    mart = MonthlyPaymentMart(spark, str(tmp_path))
    mart_dir = tmp_path / ORDER_PAYMENTS.name
    mart.initialise(raw.loaded_before(SINCE))
    january_files = parquet_files(mart_dir / "order_purchase_month=2025-01")

    assert_rows(mart.update(raw, SINCE), [("unknown", 1), ("2025-03", 0)])
    assert parquet_files(mart_dir / "order_purchase_month=2025-01") == january_files
    assert not (mart_dir / "order_purchase_month=unknown").exists()

    files_after_update = parquet_files(mart_dir)
    assert mart.update(raw, SINCE).isEmpty()
    assert parquet_files(mart_dir) == files_after_update


def test_retry_restores_partition_lost_in_interrupted_update(
    spark, tmp_path, monkeypatch
):
    lake_dir = write_lake(
        tmp_path / "lake",
        orders=[make_order("o1", "c1"), make_order("late", "c1", loaded=LATER)],
        order_payments=[make_payment("o1", "10"), make_payment("late", "20")],
    )
    raw = open_lake(spark, lake_dir)
    mart = MonthlyPaymentMart(spark, str(tmp_path))
    mart.initialise(raw.loaded_before(SINCE))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_clear_partition", stop)
        mart.update(raw, SINCE)
    # Simulate a crash between removing the old January partition and moving its replacement into place.
    (tmp_path / ORDER_PAYMENTS.name / "order_purchase_month=2025-01").rename(
        tmp_path / "never put in place"
    )

    mart.update(raw, SINCE)
    assert_rows(mart.read(), run_sql_definition("order_payments_mart", lake_dir))


@pytest.mark.parametrize("lake", ["odd_lake", "empty_lake"])
def test_incremental_customer_mart_matches_full_build(spark, tmp_path, request, lake):
    lake_dir = request.getfixturevalue(lake)
    changes_df = customer_mart_incremental_merge(spark, lake_dir, str(tmp_path))
    final = run_sql_definition("customer_value_mart", lake_dir)
    assert_rows(MergedCustomerMart(spark, str(tmp_path)).read(), final)

    old = {
        row[:3]: row
        for row in to_tuples(run_sql_definition("customer_value_mart", lake_dir, SINCE))
    }
    new = {row[:3]: row for row in to_tuples(final)}
    expected = [(*row, "delete") for key, row in old.items() if key not in new]
    expected += [
        (*row, "update" if key in old else "insert")
        for key, row in new.items()
        if old.get(key) != row
    ]
    assert_rows(changes_df, expected)


def test_late_arriving_customer_reassigns_payments_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    lake_dir = write_lake(
        tmp_path / "lake",
        customers=[make_customer("c1", "u2"), make_customer("c1", "u1", loaded=LATER)],
        orders=[make_order("o1", "c1")],
        order_payments=[make_payment("o1", "10")],
    )
    raw = open_lake(spark, lake_dir)
    mart = MergedCustomerMart(spark, str(tmp_path))
    mart.initialise(raw.loaded_before(SINCE))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("tenderlake.sources.storage.StoragePath.write_text", stop)
        mart.update(raw, SINCE)

    changes_df = mart.update(raw, SINCE).select(
        "customer_unique_id", "total_payment_value", "change_type"
    )
    assert_rows(changes_df, [("u1", 10.0, "insert"), ("u2", 10.0, "delete")])
    assert mart.update(raw, SINCE).isEmpty()
    assert_rows(mart.read(), run_sql_definition("customer_value_mart", lake_dir))


@pytest.mark.parametrize(("kind", "name"), MARTS)
def test_update_prunes_load_partitions_without_affected_orders(
    spark, tmp_path, kind, name
):
    pruned_date = date(2025, 1, 11)
    affected_date = date(2025, 11, 20)
    unpartitioned_dir = write_lake(
        tmp_path / "flat",
        customers=[make_customer("c1", "u1")],
        orders=[
            make_order("old", "c1", loaded=pruned_date),
            make_order("recent", "c1", "2025-11-19", loaded=affected_date),
        ],
        order_payments=[
            make_payment("old", "10"),
            *(
                make_payment("recent", "5", loaded=day)
                for day in (affected_date, LATER)
            ),
        ],
        order_items=[
            make_item("old", "10", loaded=pruned_date),
            make_item("recent", "10", loaded=affected_date),
        ],
    )
    for table in MART_INPUT_COLUMNS:
        open_lake(spark, unpartitioned_dir)[table].write.parquet(
            raw_table_path(str(tmp_path), table), partitionBy="load_date"
        )
    raw = open_lake(spark, str(tmp_path))
    mart = kind(spark, str(tmp_path))
    mart.initialise(raw.loaded_before(SINCE))
    # Corrupt these files so that the update fails if it reads them.
    for table in ("orders", "order_items"):
        for file in parquet_files(
            tmp_path / f"raw_{table}.parquet/load_date={pruned_date}"
        ):
            file.write_bytes(bytes(file.stat().st_size))
    mart.update(raw, SINCE)
    assert_rows(mart.read(), run_sql_definition(name, unpartitioned_dir))


@pytest.mark.parametrize(("kind", "name"), MARTS)
def test_mart_supports_reinitialisation_and_overlapping_updates(
    spark, odd_lake, tmp_path, monkeypatch, kind, name
):
    monkeypatch.setattr(KeyedTable, "compact_every", 2)
    raw = open_lake(spark, odd_lake)
    mart = kind(spark, str(tmp_path))
    initial_cutoff = date(2024, 12, 3)
    mart.initialise(raw)
    mart.initialise(raw.loaded_before(initial_cutoff))
    mart.update(raw.loaded_before(SINCE), initial_cutoff)
    mart.update(raw, date(2025, 7, 1))
    assert_rows(mart.read(), run_sql_definition(name, odd_lake))


@pytest.fixture(scope="module")
def dated_lake(spark, tmp_path_factory):
    """Write a lake with 100,000 orders from 10,000 customers in 50 weekly load partitions ending on SINCE."""
    lake_dir = str(tmp_path_factory.mktemp("dated"))
    row_id = col("id")
    load_date = date_sub(lit(SINCE), 7 * (row_id / 2000).cast("int"))
    customer_id = F.hex(xxhash64(row_id % 10_000))
    order_id = F.hex(xxhash64(row_id))
    price = (row_id % 97).cast("string")
    tables = {
        "customers": (
            range(90_000, 100_000),
            make_customer(customer_id, customer_id, loaded=load_date),
        ),
        "orders": (
            range(100_000),
            make_order(
                order_id,
                customer_id,
                load_date.cast("string"),
                approved="",
                loaded=load_date,
            ),
        ),
        "order_payments": (
            range(100_000),
            make_payment(order_id, price, loaded=load_date),
        ),
        "order_items": (range(100_000), make_item(order_id, price, loaded=load_date)),
    }
    for table, (id_range, row_template) in tables.items():
        df = (
            spark.range(id_range.start, id_range.stop)
            .select(*map(lit, row_template))
            .toDF(*COLUMNS[table].split())
        )
        df.write.parquet(raw_table_path(lake_dir, table), partitionBy="load_date")
    return lake_dir


@pytest.mark.parametrize("kind", [MonthlyPaymentMart, MergedCustomerMart])
def test_incremental_update_reads_and_shuffles_less_than_full_build(
    spark, dated_lake, tmp_path, kind
):
    raw = open_lake(spark, dated_lake)
    mart = kind(spark, str(tmp_path))
    with measured(spark) as build_metrics:
        mart.initialise(raw.loaded_before(SINCE))
    with measured(spark) as update_metrics:
        assert not mart.update(raw, SINCE).isEmpty()
    assert (
        update_metrics["read"] < build_metrics["read"]
        and update_metrics["shuffled"] < build_metrics["shuffled"] / 4
    )


@pytest.mark.parametrize("mart", [MonthlyPaymentMart, MergedCustomerMart])
def test_update_rejects_uninitialised_mart(spark, odd_lake, tmp_path, mart):
    with pytest.raises(MissingInputError, match="no first state"):
        mart(spark, str(tmp_path)).update(open_lake(spark, odd_lake), SINCE)


def test_order_upsert_handles_replayed_and_out_of_order_batches(
    spark, odd_lake, tmp_path
):
    raw = open_lake(spark, odd_lake)
    table = LatestOrders(spark, str(tmp_path))
    for batch in (
        raw.loaded_since(SINCE),
        raw.loaded_before(SINCE),
        raw.loaded_before(SINCE),
    ):
        table.merge(batch["orders"])
    assert_rows(table.read(), run_sql_definition("orders_latest_upsert", odd_lake))
