"""Build a packing plan for training sequences from raw documents: filter, deduplicate, redact and pack.

Every stage takes the session, the previous stage's output and the data directory. Labels refer to the documents in that
directory, so the two quality stages are fitted on those and then applied to their input. All stages except the last
preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tenderlake.llm.near_duplicates import drop_near_duplicates
from tenderlake.llm.quality_classifier import (
    GOOD,
    fit_grade_model,
    grade_documents,
    ratings_from_labels,
)
from tenderlake.llm.quality_rules import (
    apply_rules,
    calibrate,
    compute_labelled_statistics,
    compute_text_statistics,
)
from tenderlake.llm.queries import read_corpus_table, build_packing_plan
from tenderlake.llm.secret_samples import bootstrap_samples
from tenderlake.llm.secret_scan import fit_randomness_model, redact_secrets
from tenderlake.sinks.scratch import materialize


def _with_row_struct(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with operators, and select ``required_cols``."""
    return docs.select(struct("*").alias("row"), *required_cols)


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (e.g. null or empty text) or language thresholds. Duplicates are kept."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    calibration = calibrate(
        compute_labelled_statistics(
            read_corpus_table(spark, sf_dir, "documents"), labels
        ),
        labels,
    )
    statistics = compute_text_statistics(
        _with_row_struct(docs, "text", "lang"), keep=["row", "lang"]
    )
    return apply_rules(statistics, calibration).filter("kept").select("row.*")


def filter_by_grade(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more likely junk or abusive than good, e.g. those with no words. Keep all if no label is bad."""
    ratings = ratings_from_labels(read_corpus_table(spark, sf_dir, "labels"))
    model = fit_grade_model(read_corpus_table(spark, sf_dir, "documents"), ratings)
    return (
        grade_documents(_with_row_struct(docs, "text"), model, GOOD, keep=["row"])
        .filter("kept")
        .select("row.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per group of exact and near duplicates. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. Keep all rows; those without secrets are unchanged."""
    redacted = redact_secrets(
        _with_row_struct(docs, "text"),
        fit_randomness_model(bootstrap_samples(docs)),
        keep=["row"],
    )
    n_chars = when(col("n_secrets") > 0, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return redacted.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into sequences, one output row per chunk. Null text yields only the end token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_grade),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
