"""Collect Spark input and shuffle metrics for a block of code from the test session's event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with Spark metrics when the block exits.

    The keys are ``jobs`` (jobs started), ``rows`` (input records), ``read`` (input bytes),
    ``text`` (input bytes from text scans) and ``shuffled`` (shuffle bytes written).
    """
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob(
        f"{spark.sparkContext.applicationId}*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    metrics = Counter()
    text_stage_ids = set()
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    yield metrics
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        events = [
            json.loads(line)
            for line in log_file
            if line.startswith(b'{"Event":"Spark') and line.endswith(b"\n")
        ]
    for event in events:
        metrics["jobs"] += event["Event"] == "SparkListenerJobStart"
        if event["Event"] == "SparkListenerStageSubmitted" and "Scan text" in str(
            event["Stage Info"]["RDD Info"]
        ):
            text_stage_ids.add(event["Stage Info"]["Stage ID"])
        if task_metrics := event.get("Task Metrics"):
            bytes_read = task_metrics["Input Metrics"]["Bytes Read"]
            # A stage may union text and Parquet scans. Only Parquet tasks report input batches.
            is_text = event[
                "Stage ID"
            ] in text_stage_ids and "number of input batches" not in str(
                event["Task Info"]
            )
            metrics.update(
                read=bytes_read,
                text=bytes_read * is_text,
                rows=task_metrics["Input Metrics"]["Records Read"],
            )
            metrics.update(
                shuffled=task_metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            )
