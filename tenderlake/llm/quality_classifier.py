"""Document quality grading with an ordinal model over hashed text features.

The model is fitted on a bounded sample of rated documents. Inference is a single shuffle-free pass over the full texts.
It produces an expected grade for ranking and the probability of reaching a minimum grade for filtering.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, exp, length, lit, when

from tenderlake.llm.batches import (
    Columns,
    hash_strings,
    map_values,
    offsets_to_parent_indices,
    pack_binary,
    mix64,
    split_words,
    unpack_binary,
)
from tenderlake.llm.columns import sanitise_text
from tenderlake.llm.membership import bounded_sample
from tenderlake.llm.ordinal import SparseRows, fit_cumulative_link

NUM_FEATURES = 1 << 18
JUNK, ABUSIVE, GOOD = range(3)
_ROOT_LETTERS = 4

# Classes for a word's last byte: one for letters and non-ASCII bytes, one for digits, and one per symbol.
_BYTE_SHAPE_CLASSES = np.array(
    [
        (
            0
            if byte > 127 or chr(byte) in ascii_letters
            else 1 if chr(byte) in digits else byte
        )
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class GradeModel:
    """A fitted ordinal model: shared weights, grades in ascending order, and thresholds between adjacent grades."""

    weights: np.ndarray
    grades: list[float]
    thresholds: list[float]


def ratings_from_labels(labels_df: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to junk, abusive (high quality but toxic), good, or null if unknown."""
    is_quality = col("quality") > 0
    is_toxic = col("toxic") > 0
    grade = (
        when(~is_quality, JUNK)
        .when(is_quality & is_toxic, ABUSIVE)
        .when(is_quality & ~is_toxic, GOOD)
    )
    return labels_df.select("doc_id", grade.alias("grade"))


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Return one row per text with the square-rooted relative frequencies of hashed stems, prefixes and word shapes.

    A stem is the lowercased word without surrounding punctuation. Its prefix lets inflected and compound forms share a
    weight, even if they were not seen in training. A shape encodes the class of the last byte, the word length (unless
    it ends in a symbol), whether the word is uppercase and whether it repeats the previous word.
    """
    words, offsets = split_words(texts)
    vocabulary = words.dictionary
    word_ids = words.indices.to_numpy()
    doc_indices = offsets_to_parent_indices(offsets)
    cleaned = pc.utf8_lower(pc.ascii_trim(vocabulary, punctuation))
    stems = hash_strings(cleaned)
    prefixes = mix64(hash_strings(pc.utf8_slice_codeunits(cleaned, 0, _ROOT_LETTERS)))
    data, byte_offsets = unpack_binary(vocabulary)
    is_upper = pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)
    endings = _BYTE_SHAPE_CLASSES[data[byte_offsets[1:] - 1]]
    log_lengths = np.log2(np.diff(byte_offsets)).astype(int)
    shapes = endings << 8 | np.where(endings > 1, 0, log_lengths) << 2 | is_upper << 1
    is_repeat = (np.diff(word_ids, prepend=-1) == 0) & (
        np.diff(doc_indices, prepend=-1) == 0
    )

    feature_hashes = (
        stems[word_ids],
        prefixes[word_ids],
        mix64((shapes[word_ids] + is_repeat + 1).astype(np.uint64)),
    )
    entries = [
        doc_indices * NUM_FEATURES + (hashes.view(np.int64) & (NUM_FEATURES - 1))
        for hashes in feature_hashes
    ]
    entries, counts = np.unique(np.concatenate(entries), return_counts=True)
    rows, columns = np.divmod(entries, NUM_FEATURES)
    term_freqs = counts / np.diff(offsets)[rows]
    return SparseRows(
        np.searchsorted(rows, range(len(offsets))),
        columns.astype("i4"),
        np.sqrt(term_freqs, dtype="f4"),
    )


def _packed_features(texts: pa.Array) -> Columns:
    features = extract_hashed_features(texts)
    return pack_binary(features.columns, features.offsets), pack_binary(
        features.values, features.offsets
    )


def fit_grade_model(
    docs_df: DataFrame,
    ratings_df: DataFrame,
    max_rows: int = 10_000,
    ridge: float = 0.001,
    max_iter: int = 60,
) -> GradeModel:
    """Fit on a hash sample of at most ``max_rows`` rated documents (``doc_id``, ``grade``). Grades can be any numbers.

    Null ids, null grades and texts without words are excluded. Duplicate ids resolve to the lowest grade and the first
    text in sort order.
    """
    grades_df = (
        ratings_df.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    sample_df = (
        docs_df.select("doc_id", "text")
        .join(broadcast(bounded_sample(grades_df, "doc_id", max_rows)), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.min("text").alias("text"))
    )
    schema = "columns binary, values binary"
    features_df = map_values(
        sample_df, sanitise_text("text"), _packed_features, schema, ["doc_id", "grade"]
    )
    table = features_df.filter(length("columns") > 0).toArrow().sort_by("doc_id")
    (columns, offsets), (values, _) = (
        unpack_binary(table[name].combine_chunks()) for name in ("columns", "values")
    )
    features = SparseRows(offsets // 4, columns.view("i4"), values.view("f4"))
    grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    weights, thresholds = fit_cumulative_link(
        features, levels, NUM_FEATURES, ridge, max_iter
    )
    return GradeModel(
        weights.astype(np.float32), grades.astype(float).tolist(), thresholds.tolist()
    )


def _tail_probabilities(model: GradeModel) -> dict[float, Column]:
    tail_probs = [
        1 / (1 + exp(threshold - col("score"))) for threshold in model.thresholds
    ]
    return dict(zip(model.grades, [lit(1.0), *tail_probs], strict=False))


def grade_documents(
    docs_df: DataFrame,
    model: GradeModel,
    min_grade: float,
    min_prob: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute ``score``, ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``kept`` per text.

    Rows with a tail probability of at least ``min_prob`` are kept. A null text, or one without words, gets the lowest
    grade with probability 1. If the model was fitted without ratings, the expected grade and tail probability are null
    and every row is kept. If all training grades were below ``min_grade``, no rows are kept.
    """
    weights = model.weights

    def score_batch(texts: pa.Array) -> Columns:
        features = extract_hashed_features(texts)
        return (
            np.where(np.diff(features.offsets) > 0, features.times(weights), -np.inf),
        )

    tail_probs = _tail_probabilities(model)
    null_col = lit(None).cast("double")
    increments = np.diff(model.grades, prepend=0).tolist()
    expected = sum(
        increment * prob
        for increment, prob in zip(increments, tail_probs.values(), strict=True)
    )
    tail = next(
        (prob for grade, prob in tail_probs.items() if grade >= min_grade), lit(0.0)
    )
    expected, tail = (expected, tail) if model.grades else (null_col, null_col)
    return map_values(
        docs_df, sanitise_text("text"), score_batch, "score double", keep
    ).withColumns(
        {
            "expected_grade": expected,
            "tail_probability": tail,
            "kept": coalesce(tail >= min_prob, lit(True)),
        }
    )
