"""Tests for sequence packing: sum-of-squares placement, token preservation and packing efficiency."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tenderlake.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    place_by_sum_of_squares,
)
from tenderlake.llm.queries import packed_documents
from tests.llm.corpus import make_documents_df, generate_text, table


def check_sequence_lengths(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence lengths in tokens."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_each_placement_minimises_sum_of_squares():
    lengths = np.random.default_rng(0).integers(3, 17, 400)
    free_space = {}

    def score_placement(bin_id, length):
        counts = Counter((free_space | {bin_id: free_space[bin_id] - length}).values())
        return sum(count**2 for gap, count in counts.items() if gap), free_space[bin_id]

    for piece_index, (length, bin_id, offset) in enumerate(
        zip(lengths, *place_by_sum_of_squares(lengths, 20))
    ):
        if candidate_bins := [
            candidate for candidate, gap in free_space.items() if gap >= length
        ]:
            assert bin_id in candidate_bins
            assert score_placement(bin_id, length) == min(
                score_placement(candidate, length) for candidate in candidate_bins
            )
        else:
            assert bin_id == piece_index
        assert offset == 20 - free_space.get(bin_id, 20)
        free_space[bin_id] = 20 - offset - length


def test_packing_preserves_all_tokens_of_edge_case_documents(
    spark, vocabulary, tokenizer
):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 31),
        (4, " a" * 32),
        (5, " a" * 63),
        (6, generate_text(6, 20_000)),
        (None, "x"),
    ]
    rows += [(7, "again")] * 3
    packed = pack_pieces(
        tokenize_and_split(
            make_documents_df(spark, rows), vocabulary, end_id=2, capacity=32
        ),
        capacity=32,
    )
    pieces = packed.toArrow().to_pylist()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    assert sorted(check_sequence_lengths(pieces, 32)) == sorted(
        map(len, sequences.values())
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(range(len(ids) % 32 or 32, len(ids) + 1, 32)):
            expected[
                doc_id,
                piece_index,
                max(0, end - 32),
                tuple(ids[max(0, end - 32) : end]),
            ] += 1
    packed_ids = (
        sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
        for piece in pieces
    )
    actual = Counter(
        (piece["doc_id"], piece["piece"], piece["start"], tuple(ids))
        for piece, ids in zip(pieces, packed_ids)
    )
    assert actual == expected


def test_sharded_packing_stays_efficient_with_duplicate_rows(spark):
    lengths = [*np.random.default_rng(0).integers(1, 101, 4000).tolist(), *[37] * 2000]
    pieces = pack_pieces(
        table(spark, zip(lengths), "length long"), capacity=100, shard_pieces=1000
    ).toArrow()
    sequence_lengths = check_sequence_lengths(pieces.to_pylist(), 100)
    # Lower bound: a sequence fits at most one piece over two thirds of its capacity, or two over one third.
    min_sequences = sum((length > 33) + (length > 66) for length in lengths) / 2
    assert (
        sum(sequence_lengths) == sum(lengths)
        and len(sequence_lengths) <= 1.03 * min_sequences
    )


def test_empty_input_returns_no_pieces_and_invalid_lengths_raise(spark, vocabulary):
    assert (
        pack_pieces(
            tokenize_and_split(make_documents_df(spark, []), vocabulary, end_id=2)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, zip([None, 0, 5, 11]), "length long"), capacity=10)


def test_sample_corpus_packing_is_near_optimal(spark, data_dir):
    sequence_lengths = check_sequence_lengths(
        packed_documents(spark, str(data_dir / "sf0.01")).toArrow().to_pylist(), 1024
    )
    assert len(sequence_lengths) <= 1.005 * math.ceil(sum(sequence_lengths) / 1024)
