"""License notice detection by diagonal voting, using only built-in Spark functions.

Every word k-gram in a text is hashed and joined to its positions in the templates. Each hit votes for a diagonal: its
position in the text minus its position in the template. An unmodified notice puts all votes on one diagonal, and each
inserted or deleted word shifts the remaining votes to an adjacent one. Neighbouring diagonals are therefore merged
into a candidate span, which is verified by its word-level edit distance from the template.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    levenshtein,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tenderlake.functions.values import text
from tenderlake.llm.columns import (
    ascii_lower,
    with_columns_evaluated_once,
    digest,
    literal_table,
    extract_matches,
)
from tenderlake.llm.license_templates import LICENSE_WORD, TEMPLATES, Template
from tenderlake.llm.membership import join_texts_by_digest
from tenderlake.operators.joins import skew_join
from tenderlake.sinks.scratch import materialize

# Templates are broadcast, so their total size is capped.
MAX_TEMPLATE_WORDS = 200_000
_MAX_DRIFT = 8
# Words are encoded as single characters starting at this code point, so Levenshtein distance counts word edits.
_FIRST_SYMBOL = 0x10000


def _words(texts: Column) -> Column:
    return extract_matches(ascii_lower(texts), LICENSE_WORD)


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], k: int, min_score: float
) -> DataFrame:
    rows = []
    for template_id, template in enumerate(templates):
        words = template.words
        width = min(k, len(words))
        max_edits = 0 if template.base else int(len(words) * (1 - min_score) + 1e-9)
        # A single edit breaks at most ``width`` k-grams.
        min_votes = max(1, len(words) - width + 1 - max_edits * width)
        symbols = [chr(_FIRST_SYMBOL + position) for position in range(len(words) + 1)]
        params = (width, max_edits, min(max_edits, _MAX_DRIFT), min_votes)
        rows.append(
            (
                template_id,
                template.label,
                template.base,
                words,
                template.required.split(),
                symbols,
                *params,
            )
        )
    return literal_table(
        spark,
        rows,
        "template int, label string, base boolean, wording array<string>, required array<string>, "
        "symbols array<string>, width int, max_edits int, drift int, min_votes int",
    )


def _match_kgrams(
    texts: DataFrame, template_df: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return every k-gram that matches a template, plus one marker row with a null template per input row."""
    size, width = F.size("wording"), col("width")
    template_grams = template_df.select(
        "template",
        "wording",
        "width",
        explode(sequence(lit(0), size - width)).alias("at"),
    )
    # Hashing an array gives the same result as hashing its elements as separate arguments.
    gram = xxhash64(F.slice("wording", col("at") + 1, width), width)
    template_grams = template_grams.select("template", "at", gram.alias("gram"))

    tokenized = with_columns_evaluated_once(texts, words=_words(col("text")))
    shifted = (
        F.slice("words", offset + 1, F.size("words")).alias(f"word_{offset}")
        for offset in range(max(widths))
    )
    windows = tokenized.select(
        "carried",
        "digest",
        F.size("words").cast("long").alias("n_words"),
        posexplode_outer(arrays_zip(*shifted)).alias("position", "window"),
    )
    hashes = [
        xxhash64(*(f"window.word_{offset}" for offset in range(k)), lit(k))
        for k in widths
    ]
    is_first = coalesce("position", lit(0)) == 0
    grams = when(is_first, array(lit(None), *hashes)).otherwise(array(*hashes))
    is_marker = isnull("gram")
    return (
        windows.withColumn("gram", explode(grams))
        .join(broadcast(template_grams), "gram", "left")
        .filter(is_marker | isnotnull("template"))
        .select(
            when(is_marker, col("carried")).alias("carried"),
            "digest",
            "n_words",
            "template",
            "position",
            "at",
        )
    )


def _find_candidate_spans(hits: DataFrame, template_df: DataFrame) -> DataFrame:
    """Return word spans (``start``, ``end``) whose merged diagonals have enough votes. Duplicate texts count once."""
    diagonals = hits.groupBy(
        "digest", "template", (col("position") - col("at")).alias("diagonal")
    ).agg(
        F.size(collect_set("at")).alias("votes"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )
    diagonal_window = Window.partitionBy("digest", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col("drift")
    return (
        diagonals.join(broadcast(template_df), "template")
        .withColumn("is_apart", is_new_band)
        .withColumn("band", count_if("is_apart").over(diagonal_window))
        .groupBy("digest", "template", "band", "min_votes")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("first").alias("start"),
            F.max(col("last") + col("width")).alias("end"),
        )
        .filter(col("votes") >= col("min_votes"))
        .select("digest", "template", "start", "end")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, template_df: DataFrame
) -> DataFrame:
    """Filter candidates by edit distance and required words, adding ``score``. Each text is fetched and split once."""

    def with_words(span: Column) -> Column:
        positions = sequence(span["start"], span["end"] - 1)
        return span.withField(
            "found", transform(positions, lambda position: get("words", position))
        )

    def encode_as_symbols(column: str) -> Column:
        symbols = transform(
            column,
            lambda word: col("symbols")[array_position("wording", word).cast("int")],
        )
        return concat_ws("", symbols)

    spans_by_text = candidates.groupBy("digest").agg(
        collect_list(struct("template", "start", "end")).alias("spans")
    )
    tokenized = with_columns_evaluated_once(
        join_texts_by_digest(texts, materialize(spans_by_text)),
        words=_words(col("text")),
    )
    spans = tokenized.select("digest", inline(transform("spans", with_words))).join(
        broadcast(template_df), "template"
    )
    return (
        with_columns_evaluated_once(
            spans,
            edits=levenshtein(encode_as_symbols("found"), encode_as_symbols("wording")),
        )
        .filter(
            (col("edits") <= col("max_edits"))
            & (F.size(array_except("required", "found")) == 0)
        )
        .withColumn("agreeing", F.size("wording") - col("edits"))
        .withColumn("score", col("agreeing") / F.size("wording"))
        .select("digest", "start", "end", "label", "base", "score", "agreeing")
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep all base phrases. Among notices that overlap by more than half, keep the one matching the most words."""
    position_window = Window.partitionBy("digest", "base").orderBy(
        "start", "end", "label"
    )
    prev_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_order = (desc("agreeing"), desc("score"), "label", "start")
    rank_window = Window.partitionBy("digest", "base", "passage").orderBy(*rank_order)
    return (
        spans.repartition("digest")
        .withColumn("is_apart", col("start") + col("end") >= 2 * prev_max_end)
        .withColumn("passage", count_if("is_apart").over(position_window))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("base") | (col("place") == 1))
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    min_score: float = 0.75,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``n_words`` and sorted ``spans`` (``start``, ``end``, ``label``, ``base``, ``score``) per full ``text``.

    Positions are zero-based word offsets and ends are exclusive. A span's score is 1 - edits / template words. Null
    text is treated as empty and has no spans. Rows are joined on their text digest, so null and duplicate ids are
    safe. Ties between notices on the same passage are broken by label.
    """
    sizes = [len(template.words) for template in templates]
    if not sizes or min(sizes) == 0 or sum(sizes) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates need at least one word each and at most {MAX_TEMPLATE_WORDS} together"
        )
    template_df = _build_template_table(docs.sparkSession, templates, k, min_score)
    texts = with_columns_evaluated_once(
        docs.select(struct(*keep).alias("carried"), text("text")),
        digest=digest(col("text")),
    )

    hits = materialize(
        _match_kgrams(texts, template_df, sorted({min(k, size) for size in sizes}))
    )
    spans = _resolve_overlapping_spans(
        _verify_candidates(
            _find_candidate_spans(hits.filter(isnotnull("template")), template_df),
            texts,
            template_df,
        )
    )
    span = struct("start", "end", "label", "base", "score")
    spans_by_text = spans.groupBy("digest").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    return skew_join(hits.filter(isnull("template")), spans_by_text, "digest").select(
        "carried.*", "n_words", coalesce("spans", array()).alias("spans")
    )
