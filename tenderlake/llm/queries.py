"""Queries that run each corpus operator on a full table in a data directory and return compact per-row results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    isnull,
    length,
    lit,
    raise_error,
    sha2,
    size,
    sort_array,
    substring_index,
    when,
)

from tenderlake.errors import MissingInputError
from tenderlake.llm.bpe import decode_ids, encode_texts
from tenderlake.llm.embedding_duplicates import find_embedding_duplicates
from tenderlake.llm.license_scan import find_licenses
from tenderlake.llm.near_duplicates import find_near_duplicates
from tenderlake.llm.packing import tokenize_and_split, pack_pieces
from tenderlake.llm.quality_classifier import (
    GOOD,
    fit_grade_model,
    grade_documents,
    ratings_from_labels,
)
from tenderlake.llm.quality_rules import apply_rules, calibrate, compute_text_statistics
from tenderlake.llm.secret_samples import bootstrap_samples
from tenderlake.llm.url_filter import (
    UrlRule,
    filter_urls,
    fit_url_model,
    label_by_words,
    fit_page_lexicon,
    tokenize_urls,
)
from tenderlake.llm.vocabulary import Vocabulary, load_vocabulary
from tenderlake.llm.warc_reader import read_warc
from tenderlake.llm.warc_writer import write_warc
from tenderlake.sinks.scratch import materialize, new_transient_folder
from tenderlake.sources.lake import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return read_table(spark, f"{data_dir}/{table_name}.parquet")


def _vocabulary(tokenizer_dir: str | None) -> Vocabulary:
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise MissingInputError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR, to the folder that holds {VOCABULARY_FILE}"
        )
    return load_vocabulary(os.path.join(resolved_dir, VOCABULARY_FILE))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on the crawl itself."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    urls_df = tokenize_urls(pages_df, fit_page_lexicon(pages_df))
    verdicts_df = filter_urls(
        urls_df, fit_url_model(label_by_words(urls_df)), URL_RULES
    )
    host_words = concat_ws(" ", "host_words").alias("host_words")
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability", host_words
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and its language's calibrated cutoffs."""
    stats_df = materialize(
        compute_text_statistics(read_corpus_table(spark, data_dir, "documents"))
    )
    verdicts_df = apply_rules(
        stats_df, calibrate(stats_df, read_corpus_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules", "risk_bound"
    )


def quality_grades(
    spark: SparkSession, data_dir: str, min_grade: int = GOOD
) -> DataFrame:
    """Return each document's expected grade (0 = junk, 1 = abusive, 2 = good) and whether it is kept."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    model = fit_grade_model(
        docs_df, ratings_from_labels(read_corpus_table(spark, data_dir, "labels"))
    )
    return grade_documents(docs_df, model, min_grade).drop("score")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    vocabulary = _vocabulary(tokenizer_dir)
    encoded_df = encode_texts(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    keep_cols = ("doc_id", "n_tokens", "ids_sha256")
    decoded_df = decode_ids(
        encoded_df.withColumn("ids_sha256", sha2("ids", 256)), vocabulary, keep_cols
    )
    return decoded_df.select(*keep_cols, sha2("decoded", 256).alias("decoded_sha256"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's edges and cluster using a cosine similarity of at least 0.9."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC and read them back, failing on corrupt records. Set ``archive_dir`` to keep the files."""
    archive_dir = archive_dir or new_transient_folder(spark)
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    corruption_error = raise_error(
        format_string("%s is damaged at byte %d: %s", "file", "start", "problem")
    )
    return read_warc(spark, archive_dir).select(
        "page_id",
        coalesce(length("payload"), "stated_bytes").alias("payload_bytes"),
        coalesce(sha2("payload", 256), substring_index("stated_digest", ":", -1)).alias(
            "payload_digest"
        ),
        when(isnull("problem"), col("record_type"))
        .otherwise(corruption_error)
        .alias("record_type"),
        "refers_to",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, first and last base phrase positions, and highest span score."""

    def concat_labels(spans: Column) -> Column:
        return concat_ws(",", sort_array(array_distinct(spans["label"])))

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).cast("long").alias("first_word"),
        array_max(base_spans["start"]).cast("long").alias("last_word"),
        concat_labels(base_spans).alias("base_labels"),
        concat_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def build_packing_plan(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document pieces to 1,024-token sequences, replacing each piece's token ids with a checksum."""
    pieces_df = tokenize_and_split(
        docs_df, _vocabulary(tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packing plan for all documents."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


QUERIES = {
    query.__name__: query
    for query in (
        url_verdicts,
        near_duplicate_groups,
        quality_rule_verdicts,
        quality_grades,
        bpe_round_trip,
        embedding_groups,
        warc_round_trip,
        license_labels,
        packed_documents,
    )
}
