"""Small synthetic corpora and reference implementations of the operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tenderlake.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "row",
    "carried",
    "digest",
    "words",
    "kept",
    "spans",
    "value",
    "score",
    "vertex",
    "n_words",
    "ids",
    "a.b c",
)
_SYLLABLES = "ta re mo ki lun ser pa do vel an ish or quo be zu".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate text from random pseudo-words with very little repetition."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a two-partition DataFrame with extra columns that expose name collisions in operators."""
    return with_clashing_columns(create_small_df(spark, rows, schema).coalesce(2))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(
        spark,
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )


def reference_components(
    num_vertices: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each vertex in ``range(num_vertices)``."""
    components = [{vertex} for vertex in range(num_vertices)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    return components


def smallest_id(ids: Iterable[int | None]) -> int | None:
    return min((key for key in ids if key is not None), default=None)


def assert_runs_without_python(df: DataFrame, capsys) -> None:
    df.explain()
    plan = capsys.readouterr().out
    assert not [
        name
        for name in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop")
        if name in plan
    ]
