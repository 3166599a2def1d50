"""Allow or block URLs using explicit rules, falling back to a classifier on host and path words.

Names such as ``bestonlinecasino`` are segmented into words and scored with multinomial naive Bayes. URLs that differ
only in digits and punctuation share a ``shape`` key, so they are segmented and scored once. Neither the lexicon nor the
classifier has to fit on one machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    flatten,
    lit,
    log,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    try_url_decode,
    when,
    zeroifnull,
)

from tenderlake.llm.columns import ascii_lower, digest, sanitise_text
from tenderlake.llm.segmentation import (
    Lexicon,
    fit_lexicon,
    extract_letter_runs,
    segment_runs,
)
from tenderlake.operators.joins import skew_join
from tenderlake.session import create_small_df
from tenderlake.sinks.scratch import materialize

# Words that indicate adult, gambling, drug-selling, advertising and fraudulent sites.
BLOCKLIST_WORDS = """
    adult escort escorts hentai porn porno xxx
    bets betting blackjack casino casinos gambling jackpot poker roulette slots
    cialis pills steroids viagra
    ads adserver clickbait popunder
    keygen malware payday phishing scam spam warez
""".split()

_SMOOTHING = 0.01
# Mixture weight of the allowed-class distribution in the blocked class, since blocked URLs are largely common words.
_ORDINARY_SHARE = 0.5
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule that matches a host (including its subdomains) and a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule allows or blocks; it cannot {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Naive Bayes parameters: the prior log-odds of blocking and the additive ``weight`` of each ``word``."""

    prior: float
    weights: DataFrame


def fit_page_lexicon(
    pages: DataFrame, unwanted: Iterable[str] = BLOCKLIST_WORDS
) -> Lexicon:
    """Fit a lexicon on the visible text of each page's ``html``, seeded with the ``unwanted`` words."""
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>"
    return fit_lexicon(
        pages.select(regexp_replace("html", markup_pattern, " ").alias("text")),
        unwanted,
    )


def tokenize_urls(
    pages: DataFrame, lexicon: Lexicon, keep: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Extract and materialize the ``host``, ``path``, ``shape``, ``host_words`` and ``path_words`` of each ``url``.

    Words are extracted after percent-decoding. A null URL, or one without ``://``, has an empty host and path.
    """
    host, path = (
        regexp_extract(sanitise_text("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    runs = array(
        *(
            extract_letter_runs(coalesce(try_url_decode(part), part))
            for part in (host, path)
        )
    )
    urls = pages.select(struct(*keep), ascii_lower(host), path, runs).toDF(
        "carried", "host", "path", "runs"
    )
    urls = materialize(urls.withColumn("shape", digest(col("runs"))))

    parts = (
        urls.select("shape", "runs")
        .distinct()
        .select("shape", posexplode("runs").alias("part", "runs"))
    )
    exploded_runs = materialize(
        parts.select("shape", "part", posexplode("runs").alias("place", "run"))
    )

    def collect_words(part: int) -> Column:
        segments = collect_list(when(col("part") == part, struct("place", "words")))
        return flatten(sort_array(segments)["words"])

    word_cols = ("host_words", "path_words")
    segmented = skew_join(exploded_runs, segment_runs(exploded_runs, lexicon), "run")
    shapes = segmented.groupBy("shape").agg(
        *(collect_words(part).alias(name) for part, name in enumerate(word_cols))
    )
    words = (coalesce(name, array()).alias(name) for name in word_cols)
    return materialize(
        skew_join(urls, shapes, "shape").select(
            "carried.*", "host", "path", "shape", *words
        )
    )


def label_by_words(
    urls: DataFrame, unwanted: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Add a weak ``blocked`` label to the output of :func:`tokenize_urls`, for an unlabelled crawl.

    The label is true if the host contains an ``unwanted`` word, false if neither host nor path does, and null
    otherwise. The model uses these labels to learn which other words separate the two classes.
    """
    blocklist = lit(list(unwanted)).cast("array<string>")
    in_host, in_path = (
        arrays_overlap(word_col, blocklist) for word_col in ("host_words", "path_words")
    )
    return urls.withColumn("blocked", when(in_host, True).when(~in_path, False))


def fit_url_model(
    examples: DataFrame, unwanted: Iterable[str] = BLOCKLIST_WORDS
) -> UrlModel:
    """Train the classifier on rows from :func:`tokenize_urls` that have a non-null ``blocked`` label.

    Words are deduplicated within each URL, and URLs with the same words count once, so that neither a large site nor
    a very long path dominates its class. Each ``unwanted`` word gets one pseudocount in the blocked class.
    """
    blocked = col("blocked")
    labelled = examples.select(
        blocked, array_union("host_words", "path_words").alias("words")
    )
    deduplicated = materialize(labelled.filter(blocked.isNotNull()).distinct())
    seeds = create_small_df(
        examples.sparkSession,
        [(True, word) for word in unwanted],
        "blocked boolean, word string",
    )
    class_counts = (
        count_if(blocked).alias("in_blocked"),
        count_if(~blocked).alias("in_allowed"),
    )
    word_counts = materialize(
        seeds.union(deduplicated.select(blocked, explode("words")))
        .groupBy("word")
        .agg(*class_counts)
    )

    smoothed = [col("in_blocked") + _SMOOTHING, col("in_allowed") + _SMOOTHING]
    totals = word_counts.agg(*map(F.sum, smoothed)).first()
    blocked_likelihood, allowed_likelihood = (
        count / total for count, total in zip(smoothed, totals, strict=True)
    )
    weight = log(
        _ORDINARY_SHARE
        + (1 - _ORDINARY_SHARE) * blocked_likelihood / allowed_likelihood
    )
    num_blocked, num_allowed = deduplicated.agg(*class_counts).first()
    return UrlModel(
        math.log((num_blocked + 1) / (num_allowed + 1)),
        word_counts.select("word", weight.alias("weight")),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")),
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (len(str(rule)), rule.verdict), reverse=True
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def filter_urls(
    urls: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``rule``, ``verdict`` and ``block_probability`` to the output of :func:`tokenize_urls`.

    The longest matching rule takes precedence, and ``block`` wins ties. If no rule matches, a URL is blocked when its
    block probability exceeds 0.5. Out-of-vocabulary words are ignored, and a URL with no known words is allowed.
    Rules are inlined in the query plan, so they suit a short list of exceptions, not a blocklist of millions.
    """
    shapes = urls.select(
        "shape", concat("host_words", "path_words").alias("words")
    ).distinct()
    words = materialize(shapes.select("shape", explode("words").alias("word")))
    scores = (
        skew_join(words, model.weights, "word", "inner")
        .groupBy("shape")
        .agg(F.sum("weight").alias("evidence"))
    )
    probability = zeroifnull(1 / (1 + exp(-model.prior - col("evidence"))))
    rule = _longest_matching_rule(rules)
    verdict = coalesce(
        rule["verdict"], when(probability > 0.5, "block").otherwise("allow")
    )
    output_cols = {
        "rule": rule["name"],
        "verdict": verdict,
        "block_probability": probability,
    }
    return (
        skew_join(urls, scores, "shape")
        .withColumns(output_cols)
        .drop("shape", "evidence")
    )
