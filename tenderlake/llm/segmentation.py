"""Word segmentation of concatenated names using a unigram model.

The lexicon contains every word in the corpus, so it stays in a DataFrame. Each distinct run of letters is joined to
the lexicon on its substrings, and a task then segments the run using only the matched entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    left,
    lit,
    log,
    lower,
    sequence,
    sort_array,
    struct,
    transform,
)

from tenderlake.llm.batches import Columns, map_batches
from tenderlake.llm.columns import digest, extract_matches
from tenderlake.operators.joins import skew_join
from tenderlake.session import create_small_df
from tenderlake.sinks.scratch import materialize

# Longer runs of letters are assumed to contain multiple words.
_MAX_WORD_LENGTH = 24
# An out-of-vocabulary word gets the probability of the rarest known word, divided by ten for each letter.
_UNKNOWN_LETTER_COST = math.log(10)
# Seed words get a probability of at least 1 / this value.
_SEED_WORD_INVERSE_FREQUENCY = 10_000


@dataclass(frozen=True)
class Lexicon:
    """Unigram model: the ``cost`` (negative log-probability) of each ``word``, and the cost of a word seen once."""

    costs: DataFrame
    rarest_cost: float


def extract_letter_runs(text: Column) -> Column:
    """Extract lowercased runs of consecutive letters from a text column."""
    return extract_matches(lower(text), r"\p{L}+")


def fit_lexicon(texts: DataFrame, vouched: Iterable[str] = ()) -> Lexicon:
    """Fit a lexicon on word counts from the full ``text`` column, always including the ``vouched`` seed words."""
    words = texts.select(
        explode(extract_letter_runs(col("text"))).alias("word")
    ).filter(F.length("word") <= _MAX_WORD_LENGTH)
    counts = materialize(words.groupBy("word").count())
    total = max(
        counts.agg(F.sum("count")).first()[0] or 0, _SEED_WORD_INVERSE_FREQUENCY
    )
    seed_costs = [(word, math.log(_SEED_WORD_INVERSE_FREQUENCY)) for word in vouched]
    costs = counts.select("word", log(total / col("count")).alias("cost"))
    return Lexicon(
        costs.union(
            create_small_df(texts.sparkSession, seed_costs, "word string, cost double")
        ),
        math.log(total),
    )


def viterbi_segment(
    letters: str, costs: Mapping[str, float], rarest_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation using Viterbi search. Ties are broken in favour of the longer last word."""

    def word_cost(word: str) -> float:
        return costs.get(word, rarest_cost + _UNKNOWN_LETTER_COST * len(word))

    best = [(0.0, 0)]
    for end in range(1, len(letters) + 1):
        starts = range(max(0, end - _MAX_WORD_LENGTH), end)
        best.append(
            min(
                (best[start][0] + word_cost(letters[start:end]), start)
                for start in starts
            )
        )
    words, end = [], len(letters)
    while end:
        words.append(letters[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_runs(runs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Segment each distinct ``run`` into ``words``."""
    rarest_cost = lexicon.rarest_cost

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            run_costs = (
                {entry["word"]: entry["cost"] for entry in row.as_py() or []}
                for row in batch["known"]
            )
            pairs = zip(batch["run"].to_pylist(), run_costs, strict=True)
            yield batch["run"], [
                viterbi_segment(run, costs, rarest_cost) for run, costs in pairs
            ]

    distinct_runs = materialize(
        runs.select("run").distinct().withColumn("key", digest(col("run")))
    )
    windows = array_distinct(
        extract_matches("run", f"(?=(.{{1,{_MAX_WORD_LENGTH}}}))", 1)
    )
    prefixes = transform(
        sequence(lit(1), F.length("window")), lambda length: left("window", length)
    )
    substrings = distinct_runs.select("key", explode(windows).alias("window")).select(
        "key", explode(prefixes).alias("word")
    )
    # Sort by descending cost so that a duplicated word keeps its lowest cost when the entries are loaded into a dict.
    entries = sort_array(collect_set(struct("cost", "word")), asc=False)
    known_words = (
        skew_join(substrings, lexicon.costs, "word", "inner")
        .groupBy("key")
        .agg(entries.alias("known"))
    )
    return map_batches(
        distinct_runs.join(known_words, "key", "left"),
        segment_batches,
        "run string, words array<string>",
    )
