"""Backfill a streaming job from landed tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, octet_length, pmod, unix_date, xxhash64
from pyspark.sql.types import StructType

from tenderlake.functions.money import total
from tenderlake.functions.values import text
from tenderlake.operators.joins import union_all
from tenderlake.session import run_concurrently
from tenderlake.sinks.scratch import new_transient_folder
from tenderlake.sources.storage import StoragePath
from tenderlake.streaming.job import STREAM_SCHEMAS, StreamJob

MIN_DELIVERIES = 3


def _estimate_delivery_count(job: StreamJob, tables: Sequence[DataFrame]) -> int:
    """Estimate how many deliveries are needed for each to hold roughly ``job.batch_bytes``."""
    row_sizes = union_all(
        table.select(
            sum(octet_length(text(name)) for name in table.columns).alias("size")
        )
        for table in tables
    )
    return max(
        MIN_DELIVERIES,
        math.ceil(row_sizes.agg(total("size")).first()[0] / job.batch_bytes),
    )


def _bucket_by_load_date(tables: Sequence[DataFrame], num_buckets: int) -> Column:
    """Return a bucket index that splits the load date range of all tables into equal-width intervals."""
    day = unix_date("load_date")
    min_day, max_day = (
        union_all(table.select("load_date") for table in tables)
        .agg(F.min(day), F.max(day))
        .first()
    )
    return (
        lit(0)
        if min_day is None
        else floor((day - min_day).cast("long") * num_buckets / (max_day - min_day + 1))
    )


def replay(job: StreamJob, *tables: DataFrame, scatter_by: Sequence[str] = ()) -> None:
    """Replay all rows of ``tables``, one table per source, through a new job in deliveries sized by bytes.

    Rows arrive in ``load_date`` order or, for tables without that column, hash-partitioned by ``scatter_by``.
    Each delivery is moved into an inbox directory and the job resumes from its checkpoint, as in a scheduled run.
    After the backfill, the job can continue from a live inbox.
    """
    spark = job.spark
    if (StoragePath(spark, job.folder) / "checkpoints").exists():
        raise FileExistsError(
            f"{job.folder} already holds a stream's state; replaying into it would count rows twice"
        )
    schemas = (StructType.fromDDL(STREAM_SCHEMAS[source]) for source in job.sources)
    tables = [df.to(schema) for df, schema in zip(tables, schemas, strict=True)]
    num_deliveries = _estimate_delivery_count(job, tables)
    bucket = (
        pmod(xxhash64(*scatter_by), lit(num_deliveries))
        if scatter_by
        else _bucket_by_load_date(tables, num_deliveries)
    )
    staging, inbox = (StoragePath(spark, new_transient_folder(spark)) for _ in range(2))

    def stage_deliveries(source: str, df: DataFrame) -> None:
        df.withColumn("delivery", bucket).write.parquet(
            str(staging / source), partitionBy="delivery"
        )
        (inbox / source).make_folder()

    run_concurrently(
        spark,
        [
            partial(stage_deliveries, source, df)
            for source, df in zip(job.sources, tables, strict=True)
        ],
    )
    for delivery_id in range(num_deliveries):
        ready_sources = [
            source
            for source in job.sources
            if (staging / f"{source}/delivery={delivery_id}").exists()
        ]
        for source in ready_sources:
            (staging / f"{source}/delivery={delivery_id}").move_to(
                inbox / f"{source}/{delivery_id}"
            )
        if ready_sources:
            job.run(str(inbox), at_once=True)
