"""Tests for text statistics against a Python reference, and for the false rejection bound of calibrated cutoffs."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, lit, rand, when

from tenderlake.llm import binomial
from tenderlake.llm.quality_rules import (
    StratumCalibration,
    CalibrationConfig,
    Rule,
    apply_rules,
    calibrate,
    compute_text_statistics,
)
from tenderlake.llm.queries import read_corpus_table, quality_rule_verdicts
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import (
    assert_runs_without_python,
    make_documents_df,
    generate_text,
    table,
)

LABEL_SCHEMA = "doc_id long, quality int"


def reference_quality_metrics(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_text_statistics_match_python_reference(spark, capsys):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "a b ",
        "\n",
        "\r\n",
        "\x0b",
        "😀#",
        "\xa0",
        "\x1c",
        "<É> ",
    ]
    texts = [
        None,
        "",
        "\n\n \n \n",
        "a " * 5,
        "a " * 6,
        "ab c d e f a bc d e f",
        generate_text(1, 100_000),
        "spam " * 50_000,
    ]
    texts += [
        f"{generate_text(2, 5)} {generate_text(3, num_filler_words)} {generate_text(2, 5)}"
        for num_filler_words in (39, 40)
    ]
    texts += [
        "".join(rng.choices(fragments, [9, 9, 9, 4, 1, 1, 1, 1, 1, 1], k=size))
        for size in range(80)
    ]
    rows = [*enumerate(texts), (None, "nameless"), (3, texts[3])]
    statistics = compute_text_statistics(make_documents_df(spark, rows))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_rows(
        statistics.select(columns),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )
    assert_runs_without_python(apply_rules(statistics, {}).filter("kept"), capsys)


@pytest.mark.parametrize(
    ("successes", "trials"), [(0, 59), (3, 200), (40, 900), (7, 8)]
)
def test_clopper_pearson_bound_has_requested_tail_probability(successes, trials):
    rate = binomial.clopper_pearson_upper_bound(successes, trials, 0.01)
    tail_probability = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(successes + 1)
    )
    assert tail_probability == pytest.approx(0.01, rel=1e-5)


def test_false_rejection_rate_is_bounded_in_every_stratum(spark):
    # Good documents have ratios uniform on [0, 1), so a cutoff c has a true false rejection rate of 1 - c. Bad ones
    # lie just under 1, which pushes each of the 150 strata to the strictest cutoff its own sample allows.
    rule = Rule(
        "noise", "noise", "one", tuple(percent / 100 for percent in range(99, 79, -1))
    )
    is_good = col("id") % 2 == 0
    statistics = spark.range(150 * 1000).select(
        col("id").alias("doc_id"),
        floor(col("id") / 1000).alias("lang"),
        when(is_good, rand(1)).otherwise(0.8 + rand(2) / 5).alias("noise"),
        lit(1).alias("one"),
        lit(False).alias("base_failed"),
        is_good.cast("int").alias("quality"),
    )
    config = CalibrationConfig(max_false_rejection=0.1, bad_per_good=0)
    calibrations = calibrate(
        statistics.drop("quality"), statistics, terms=config, rules=[rule]
    ).values()
    risks = [1 - calibration.cutoffs["noise"] for calibration in calibrations]
    assert len(risks) == 150 and sum(risks) / 150 > 0.03
    assert all(
        risk <= calibration.risk_bound <= 0.1
        for risk, calibration in zip(risks, calibrations)
    )


def test_calibrates_only_strata_with_enough_distinct_labels(spark):
    def make_text(doc_id):
        return generate_text(doc_id, 20).replace(
            " ", " | " if doc_id % 10 == 0 else " "
        )

    rows = [(doc_id, make_text(doc_id), None) for doc_id in range(200)] + [
        (doc_id, make_text(doc_id), "rare") for doc_id in range(200, 240)
    ] * 9
    labels = [(doc_id, int(doc_id % 10 > 0)) for doc_id, *_ in rows] + [
        (None, 1),
        (1, None),
        (2, 0),
    ]
    statistics = compute_text_statistics(
        table(spark, rows, "doc_id long, text string, lang string")
    )
    calibrations = calibrate(statistics, table(spark, labels, LABEL_SCHEMA))
    assert list(calibrations) == [None] and calibrations[None].cutoffs == {
        "symbols": 0.25
    }
    assert_rows(
        apply_rules(statistics, calibrations).filter("NOT kept").select("doc_id"),
        list(zip(range(0, 200, 10))),
    )


def test_cutoff_is_inclusive_and_base_failures_are_rejected(spark):
    rows = [
        (1, generate_text(1, 10) + "#####"),
        (2, generate_text(1, 10) + "######"),
        (3, generate_text(1, 9)),
        (4, None),
    ]
    verdicts = apply_rules(
        compute_text_statistics(make_documents_df(spark, rows)),
        {"en": StratumCalibration({"symbols": 0.5}, 0.01)},
    )
    expected = [(1, True, ""), (2, False, "symbols"), (3, False, ""), (4, False, "")]
    assert_rows(verdicts.select("doc_id", "kept", "failed_rules"), expected)


def test_empty_input_returns_no_calibrations_or_rows(spark):
    statistics = compute_text_statistics(make_documents_df(spark, []))
    assert calibrate(statistics, table(spark, [], LABEL_SCHEMA)) == {}
    assert apply_rules(statistics, {}).count() == 0


def test_cutoffs_reject_low_quality_sample_documents_missed_by_base_rules(
    spark, data_dir
):
    corpus_dir = str(data_dir / "sf0.01")
    verdicts = quality_rule_verdicts(spark, corpus_dir).filter(
        "NOT base_failed AND risk_bound > 0"
    )
    outcomes = verdicts.join(
        read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    ).select("quality", "kept")
    assert set(to_tuples(outcomes)) == {(1, True), (0, False)}
