"""Working on Arrow batches inside a task, in portions of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderlake.session import set_default_options

SLICE_BYTES = 2 * 1024 * 1024
# Just under two portions, because Spark closes a batch only after the row that fills it.
BATCH_BYTES = 4_000_000

Columns = Sequence[pa.Array | np.ndarray | list]


def _release_freed_memory() -> None:
    """Workers outlive their tasks, and the allocators of Arrow and NumPy would keep what those have freed."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``mapInArrow`` for a function that yields plain columns, which are converted to the types of the schema.

    An executor holds each batch several times outside its heap, so batches are limited to ``BATCH_BYTES`` unless the
    session has a limit of its own. Spark reads that option only when the job runs, so it stays set.
    """
    set_default_options(
        rows.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)},
    )
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    layout = to_arrow_schema(struct)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=layout)
        _release_freed_memory()

    convert.__name__ = work.__name__
    return rows.mapInArrow(convert, struct)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with a few megabytes in a text or binary column. A larger value is never cut."""
    for batch in batches:
        filled = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(run_bounds(filled // SLICE_BYTES)):
            yield batch.slice(start, end - start)


def map_values(
    rows: DataFrame,
    value: Column,
    compute: Callable[[pa.Array], Columns],
    added: str,
    keep: Sequence[str],
) -> DataFrame:
    """The ``keep`` columns of each row, and the ``added`` ones as computed from a text or binary value."""
    given = rows.select(F.struct(*keep).alias("carried"), value.alias("value"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for portion in slice_batches(batches, "value"):
            yield portion["carried"], *compute(portion["value"])

    work.__name__ = compute.__name__
    results = StructType.fromDDL(added)
    return map_batches(
        given, work, StructType([given.schema["carried"], *results])
    ).select("carried.*", *results.names)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and where the last one ends."""
    is_bound = np.ones(len(keys[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_bound)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Pass batches of whole groups, with the bounds of the groups, to a function. Keys are integers and not null.

    Unlike ``applyInArrow``, this costs nothing per group, so it suits millions of groups of two or three rows. The
    caller has to bound the size of a group.
    """

    def bounds_of(batch: pa.RecordBatch) -> np.ndarray:
        return run_bounds(*(batch[key].to_numpy() for key in keys))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        unfinished = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*unfinished, batch])
            bounds = bounds_of(batch)[:-1]
            unfinished = [batch.slice(bounds[-1])]
            if bounds[-1]:
                yield from compute(batch.slice(0, bounds[-1]), bounds)
        for batch in unfinished:
            yield from compute(batch, bounds_of(batch))

    work.__name__ = compute.__name__
    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), work, schema
    )


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """The file system and path by which a task reaches a location that Spark names, such as ``hdfs://host/a b``."""
    return FileSystem.from_uri(quote(location, safe="/:@"))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the item that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all text or binary values, end to end and not copied, and the offsets of the values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary values that hold the elements of an array between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The runs of characters other than ASCII white space of all texts, and the offsets of each text's words."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    return (
        flat.filter(is_word).dictionary_encode(),
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each value."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(value, seed) for value in raw), np.uint64, len(raw)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a permutation of 64-bit numbers in which every bit affects every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
