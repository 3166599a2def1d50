"""Word shingling, MinHash sketches and exact Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderlake.llm.batches import (
    hash_strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_bounds,
    mix64,
    split_words,
)

TOKEN_TYPE = np.dtype("<u2")
_COLUMNS_PER_PRODUCT = 4096


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    padding, word_counts = width - 1, np.diff(offsets)
    padded = np.insert(
        hash_strings(words.dictionary)[words.indices.to_numpy()],
        np.repeat(offsets[1:], padding),
        0,
    )
    multipliers = mix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    num_windows = len(padded) - padding
    hashes = mix64(
        sum(
            padded[i : i + num_windows] * multiplier
            for i, multiplier in enumerate(multipliers)
        )
    )

    starts = offsets[:-1] + padding * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - padding, word_counts > 0)
    sorted_hashes = (
        np.sort(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    return [shingles[run_bounds(shingles)[:-1]] for shingles in sorted_hashes]


def compute_minhash_sketches(
    sets: list[np.ndarray], num_permutations: int
) -> np.ndarray:
    """Return one MinHash sketch per set, keeping 16 bits of the minimum under each permutation.

    Empty sets get all zeros. Two sketches match at any given position with probability equal to the Jaccard
    similarity of their sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
    multipliers = mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    sketches = np.zeros((len(sets), num_permutations), TOKEN_TYPE)
    permuted = np.empty_like(elements)
    for i, multiplier in enumerate(multipliers):
        sketches[sizes > 0, i] = np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts
        )
    return sketches


def find_similar_pairs(
    sets: list[np.ndarray], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs with exact Jaccard similarity >= ``threshold``. Intended for a few hundred non-empty sets."""
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    doc_freqs = np.diff(run_bounds(elements[order]))
    set_indices = offsets_to_parent_indices(lengths_to_offsets(sizes))[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    columns = offsets_to_parent_indices(lengths_to_offsets(doc_freqs[doc_freqs > 1]))

    # Count intersections by multiplying the shared-shingle incidence matrix by its transpose, in chunks of columns.
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start, end in pairwise(run_bounds(columns // _COLUMNS_PER_PRODUCT)):
        chunk = np.zeros((len(sets), columns[end - 1] - columns[start] + 1), np.float32)
        chunk[set_indices[start:end], columns[start:end] - columns[start]] = 1
        intersections += (chunk @ chunk.T).astype(np.int64)
    min_jaccard = Fraction(str(threshold))
    return np.nonzero(
        np.triu(
            min_jaccard.denominator * intersections
            >= min_jaccard.numerator * (sizes[:, None] + sizes - intersections),
            1,
        )
    )
