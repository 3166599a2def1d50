"""Quality rules whose cutoffs carry a guarantee on how much good text they reject.

Each rule has a ladder of cutoffs that is fixed beforehand, so all labelled documents serve as a holdout. For every
stratum, rule and cutoff, an exact binomial bound limits the share of good documents rejected. The Bonferroni
correction makes all bounds hold at once, so cutoffs can be picked freely as long as their bounds add up to no more
than the tolerated risk (after Angelopoulos et al., "Learn then Test", 2021). Only built-in functions touch the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tenderlake.functions.values import text
from tenderlake.llm import binomial
from tenderlake.llm.columns import (
    WORD,
    with_columns_evaluated_once,
    literal_table,
    extract_matches,
)
from tenderlake.llm.membership import split_by_bloom_filter

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_STRATA = 10_000
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ratio of two statistics is above a cutoff, or below it. Lenient cutoffs come first."""

    name: str
    numerator: str
    denominator: str
    cutoffs: tuple[float, ...]
    above: bool = True

    def rejects(self, cutoff: Column | float) -> Column:
        """Null where the ratio is undefined or there is no cutoff."""
        ratio = try_divide(self.numerator, self.denominator)
        return ratio > cutoff if self.above else ratio < cutoff


RULES = (
    Rule("symbols", "n_symbols", "n_words", (2.0, 1.0, 0.5, 0.25, 0.1)),
    Rule("repeated_lines", "n_dup_lines", "n_lines", (0.9, 0.7, 0.5, 0.3)),
    Rule("long_words", "word_chars", "n_words", (20.0, 14.0, 10.0)),
    Rule("short_words", "word_chars", "n_words", (1.5, 2.0, 3.0), above=False),
    Rule("capitals", "n_capitals", "word_chars", (0.8, 0.5, 0.25)),
    Rule("digits", "n_digits", "word_chars", (0.8, 0.5, 0.25)),
    Rule(
        "few_distinct_words",
        "n_distinct_words",
        "n_words",
        (0.05, 0.1, 0.2, 0.3),
        above=False,
    ),
)


@dataclass(frozen=True)
class CalibrationConfig:
    """What calibration has to guarantee, and how many bad documents a cutoff must catch for each good one it costs."""

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    bad_per_good: float = 10.0

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection and confidence must lie between 0 and 1"
            )


@dataclass(frozen=True)
class StratumCalibration:
    """A stratum's cutoffs by rule, and the bound on the share of its good documents that they reject together."""

    cutoffs: dict[str, float]
    risk_bound: float


def _window_hashes(words: Column) -> Column:
    starts = when(
        size(words) >= _WINDOW_WORDS, sequence(lit(0), size(words) - _WINDOW_WORDS)
    )
    return transform(
        starts,
        lambda start: xxhash64(*(words[start + step] for step in range(_WINDOW_WORDS))),
    )


def _sort_if_duplicated(windows: Column) -> Column:
    placed = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    return when(size(array_distinct(windows)) < size(windows), sort_array(placed))


def _count_repeated_words(ordered: Column) -> Column:
    """How many words lie in a window that equals its neighbour in sorted order."""

    def has_twin(entry: Column, at: Column) -> Column:
        return entry["window"].isin(
            get(ordered, at - 1)["window"], get(ordered, at + 1)["window"]
        )

    starts = F.filter(ordered, has_twin)["start"]
    covered = flatten(
        transform(starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1))
    )
    return coalesce(array_size(array_distinct(covered)), lit(0))


def compute_text_statistics(
    docs: DataFrame, keep: Sequence[str] = ("doc_id", "lang")
) -> DataFrame:
    """Count the words, characters, lines and repetitions of each whole ``text``, without a shuffle.

    ``base_failed`` marks texts of under ten words, or with over a fifth of their words in five-word windows that
    occur twice. A null text is empty: all its counts are 0 and it fails.
    """
    rows = with_columns_evaluated_once(
        docs.select(struct(*keep).alias("carried"), text("text")),
        words=extract_matches("text", WORD),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(WORD)),
    )
    rows = with_columns_evaluated_once(rows, windows=_window_hashes(col("words")))
    rows = with_columns_evaluated_once(
        rows, ordered=_sort_if_duplicated(col("windows"))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("ordered")),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("words")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_digits": regexp_count("text", lit("[0-9]")),
    }
    rows = with_columns_evaluated_once(
        rows, **{name: count.cast("long") for name, count in counts.items()}
    )
    words = col("n_words")
    base_failed = (words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * words
    )
    return rows.select("carried.*", *counts, base_failed.alias("base_failed"))


def _calibrate_stratum(
    tally: Row,
    candidates: list[tuple[Rule, float]],
    terms: CalibrationConfig,
    error: float,
) -> StratumCalibration:
    """Spend a stratum's risk on the most useful cutoffs first, at most one per rule. Ties go to the lenient one."""
    gains = [
        caught - terms.bad_per_good * lost
        for caught, lost in zip(tally.caught, tally.lost, strict=True)
    ]
    cutoffs, spent = {}, 0.0
    for index in sorted(range(len(candidates)), key=lambda index: -gains[index]):
        rule, cutoff = candidates[index]
        if gains[index] > 0 and rule.name not in cutoffs:
            bound = binomial.clopper_pearson_upper_bound(
                tally.lost[index], tally.good, error
            )
            if spent + bound <= terms.max_false_rejection:
                cutoffs[rule.name] = cutoff
                spent += bound
    return StratumCalibration(cutoffs, spent)


def calibrate(
    statistics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    terms: CalibrationConfig = CalibrationConfig(),
    rules: Sequence[Rule] = RULES,
) -> dict[str | None, StratumCalibration]:
    """Choose cutoffs per stratum from all labels (``doc_id``, ``quality``) of documents that pass the base rules.

    With the stated confidence, the cutoffs reject no more than the tolerated share of such good documents in every
    stratum at once. A stratum with too few good labels to prove that gets no certificate. Null is a stratum like any
    other. Repeated rows count once, null labels and ids not at all, and conflicting labels count as good.
    """
    candidates = [(rule, cutoff) for rule in rules for cutoff in rule.cutoffs]
    error = (1 - terms.confidence) / len(candidates)
    good = col("is_good")

    def rejected(among: Column) -> Column:
        return array(
            *(count_if(among & rule.rejects(cutoff)) for rule, cutoff in candidates)
        )

    verdicts = labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("is_good"))
    tallies = (
        statistics.filter(~col("base_failed"))
        .distinct()
        .join(verdicts, "doc_id")
        .groupBy(col(stratum).cast("string").alias("stratum"))
        .agg(
            count_if(good).alias("good"),
            rejected(good).alias("lost"),
            rejected(~good).alias("caught"),
        )
        .filter(col("good") >= math.log(error) / math.log1p(-terms.max_false_rejection))
        .take(MAX_STRATA + 1)
    )
    if len(tallies) > MAX_STRATA:
        raise ValueError(
            f"{stratum} has over {MAX_STRATA} labelled values; calibrate by a coarser column"
        )
    return {
        tally.stratum: _calibrate_stratum(
            tally, candidates, terms, error / len(tallies)
        )
        for tally in tallies
    }


def compute_labelled_statistics(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Enough statistics for :func:`calibrate`: most documents without a label are passed over, and none is shuffled."""
    possible, _ = split_by_bloom_filter(
        docs.select("doc_id", stratum, "text"), labels, "doc_id"
    )
    return compute_text_statistics(possible, ["doc_id", stratum])


def apply_rules(
    statistics: DataFrame,
    certificates: dict[str | None, StratumCalibration],
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``kept``, the comma-joined ``failed_rules`` and the stratum's ``risk_bound`` to the statistics.

    A ratio equal to its cutoff passes. In a stratum without a certificate only the base rules reject.
    """
    certified = literal_table(
        statistics.sparkSession,
        [
            (name, [one.cutoffs.get(rule.name) for rule in rules], one.risk_bound)
            for name, one in certificates.items()
        ],
        "certified_stratum string, cutoffs array<double>, risk_bound double",
    )
    same_stratum = col(stratum).cast("string").eqNullSafe(col("certified_stratum"))
    failed = concat_ws(
        ",",
        *(
            when(rule.rejects(col("cutoffs")[at]), rule.name)
            for at, rule in enumerate(rules)
        ),
    )
    return statistics.join(broadcast(certified), same_stratum, "left").select(
        *statistics.columns,
        (~col("base_failed") & (failed == "")).alias("kept"),
        failed.alias("failed_rules"),
        coalesce("risk_bound", lit(0.0)).alias("risk_bound"),
    )
