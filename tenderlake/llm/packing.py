"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., JACM 2006).

The algorithm counts open sequences by gap (remaining capacity) and places each piece to minimise the sum of squared
counts. This keeps a few gaps of every size available, so later pieces tend to find an exact fit. On an unbounded
stream it also opens sequences just to replenish a gap size. A finite batch would leave those underfilled, so this
implementation opens a sequence only when no open one has room.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tenderlake.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    slice_batches,
)
from tenderlake.llm.bpe import Encoder
from tenderlake.llm.columns import sanitise_text
from tenderlake.llm.vocabulary import Vocabulary
from tenderlake.sinks.scratch import materialize

SEQUENCE_LENGTH = 1024


def tokenize_and_split(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Every piece after the first fills a sequence. A
    null text yields only ``end_id``. Each input row produces its own pieces, regardless of its id.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = Encoder(vocabulary)
        for batch in slice_batches(batches, "text"):
            ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            piece_offsets = lengths_to_offsets(piece_counts)
            doc_indices = offsets_to_parent_indices(piece_offsets)
            piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            ends = (
                token_counts[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield batch["doc_id"].take(
                doc_indices
            ), piece_indices, ends - lengths, lengths, pack_binary(
                ids_with_eos, lengths_to_offsets(lengths)
            )

    texts_df = docs_df.select(col("doc_id").cast("long"), sanitise_text("text"))
    return map_batches(
        texts_df,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def place_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items to bins in input order and return each item's bin id and offset.

    A bin's id is the index of its first item. Ties are broken by the smallest gap.
    """
    counts = np.zeros(capacity + 1)
    # Change in the sum of squares from removing or adding a bin with each gap size. Full bins are not counted.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity], add_cost[0] = np.finfo(float).max, 0
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    bin_ids = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)

    def update_gap_count(gap: int, delta: int) -> None:
        counts[gap] += delta
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * counts[gap] if counts[gap] else np.inf
        ), 1 + 2 * counts[gap]

    for index, length in enumerate(lengths.tolist()):
        remaining = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = remaining + length
        if gap < capacity:
            bin_ids[index], offsets[index] = bins_by_gap[gap].pop(), capacity - gap
            update_gap_count(gap, -1)
        if remaining:
            bins_by_gap[remaining].append(bin_ids[index])
            update_gap_count(remaining, 1)
    return bin_ids, offsets


def pack_pieces(
    pieces_df: DataFrame, capacity: int = SEQUENCE_LENGTH, shard_pieces: int = 20_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``. Raise ``ValueError`` unless every ``length`` is between 1 and ``capacity``.

    Full pieces form their own sequences. The rest are distributed evenly, regardless of content, into shards of about
    ``shard_pieces``. Each shard is packed independently, longest piece first. Sequence ids are unique but not
    consecutive.
    """
    wrapped_df = pieces_df.drop("sequence_id", "offset").select(
        struct("*").alias("row"), "length"
    )
    indexed_df = materialize(
        wrapped_df.withColumn("serial", monotonically_increasing_id())
    )
    length = col("length")
    n_partial, n_invalid = indexed_df.agg(
        count_if(length < capacity),
        count_if(length.isNull() | ~length.between(1, capacity)),
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    def pack_shards(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        for start, end in pairwise(bounds):
            shard = batch.slice(start, end - start).sort_by(
                [("length", "descending"), ("serial", "ascending")]
            )
            bin_ids, offsets = place_by_sum_of_squares(
                shard["length"].to_numpy(), capacity
            )
            yield shard["row"], shard["serial"].take(bin_ids), offsets

    full_df = indexed_df.filter(length == capacity).select(
        "row", col("serial").alias("sequence_id"), lit(0).cast("long").alias("offset")
    )
    n_shards = max(1, math.ceil(n_partial / shard_pieces))
    sharded_df = indexed_df.filter(length < capacity).withColumn(
        "shard", pmod(xxhash64("serial"), lit(n_shards))
    )
    return full_df.union(
        map_groups(sharded_df, ["shard"], pack_shards, full_df.schema)
    ).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-piece ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
