"""Test that tasks use little memory outside the executor heap and release it on completion."""

import mmap
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col, rpad

from tenderlake.llm.batches import map_batches

MB = 1_000_000


def measure_batch_bytes(session, num_rows, text_length):
    def compute_batch_sizes(batches):
        for batch in batches:
            yield ([pc.sum(pc.binary_length(batch["text"])).as_py()],)

    texts = session.range(num_rows, numPartitions=1).select(
        rpad(col("id").cast("string"), text_length, "x").alias("text")
    )
    return [
        size
        for (size,) in map_batches(texts, compute_batch_sizes, "size long").collect()
    ]


def resident_bytes(pid):
    return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_batch_bytes_are_bounded_for_long_texts(spark):
    sizes = measure_batch_bytes(spark.newSession(), 3000, 10_000)
    assert sum(sizes) == 30 * MB and max(sizes) < 5 * MB


def test_oversized_text_is_passed_intact_in_single_row_batch(spark):
    assert measure_batch_bytes(spark.newSession(), 3, 6 * MB) == [6 * MB] * 3


def test_respects_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    assert measure_batch_bytes(session, 1000, 10_000) == [10 * MB]


def test_worker_releases_freed_memory_after_task(spark):
    def allocate_memory(batches):
        for _ in batches:
            blocks = [pa.repeat(1, 10_000) for _ in range(2500)]
            rss_pages = int(Path("/proc/self/statm").read_text().split()[1])
            yield [os.getpid()], [rss_pages], [sum(block.nbytes for block in blocks)]

    single_row_df = spark.range(1, numPartitions=1)
    [(worker_pid, rss_pages, freed_bytes)] = map_batches(
        single_row_df, allocate_memory, "worker long, pages long, freed long"
    ).collect()
    assert (
        freed_bytes == 200 * MB
        and resident_bytes(worker_pid) < rss_pages * mmap.PAGESIZE - 0.75 * freed_bytes
    )
