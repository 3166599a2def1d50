"""Synthetic CSV deliveries for tests, and a reference parser based on Python's csv module."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tenderlake.functions.csv_syntax import NULL_TOKENS
from tenderlake.sources.manifest import KNOWN_TABLES, REQUIRED_TABLES

DROP_SCHEMA = pa.schema(
    [("drop_id", pa.int64()), ("file_name", pa.string()), ("content", pa.binary())]
)

_HEADER_NAMES = (
    "Order Id",
    " review-score ",
    "REVIEW_COMMENT",
    "a.b`c",
    "PREÇO",
    "two\nlines",
)
_FIELD_VALUES = (
    "007",
    "2.0",
    " padded ",
    "",
    "NA",
    "#N/A N/A",
    " NA",
    "a,b",
    'say "hi"',
    '5" nail',
    '"',
    "back\\slash\\",
    "café",
    "one\ntwo",
    "one\r\n\r\ntwo",
    '\n",\n',
    "x" * 300,
)


@dataclass(frozen=True)
class ParsedCsv:
    """A parsed file's encoding, raw header names, normalised column names, and records keyed by column."""

    encoding: str
    names: list[str]
    columns: list[str]
    records: list[dict[str, str | None]]


def parse_reference_csv(content: bytes) -> ParsedCsv:
    try:
        text, encoding = content.decode("utf-8-sig"), "utf-8"
    except UnicodeDecodeError:
        text, encoding = content.decode("latin1"), "latin1"
    names, *rows = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    columns = [
        name.strip().lower().translate(str.maketrans(" -", "__")) for name in names
    ]
    values = (
        [None if value in NULL_TOKENS else value for value in row] for row in rows
    )
    return ParsedCsv(
        encoding,
        names,
        columns,
        [dict.fromkeys(columns) | dict(zip(columns, row)) for row in values],
    )


def make_edge_case_csv(seed: int) -> bytes:
    """Generate a well-formed CSV file with a random mix of parsing edge cases."""
    rng = random.Random(seed)

    def format_record(values: Sequence[str]) -> str:
        def format_field(value: str) -> str:
            needs_quotes = (
                value.startswith('"') or set(value) & set(",\r\n") or rng.random() < 0.2
            )
            return '"' + value.replace('"', '""') + '"' if needs_quotes else value

        return ",".join(map(format_field, values))

    single_line = rng.random() < 0.4
    names, values = (
        [text for text in pool if not (single_line and "\n" in text)]
        for pool in (_HEADER_NAMES, _FIELD_VALUES)
    )
    header = format_record(rng.sample(names, num_cols := rng.randint(1, len(names))))
    records = [
        format_record(rng.choices(values, k=rng.randint(1, num_cols)))
        for _ in range(rng.choice([0, 3, 25]))
    ]
    lines = [""] * rng.randint(0, 2) + [
        header,
        *records[:2],
        "",
        *[header] * rng.randint(0, 1),
        *records[2:],
    ]
    newline = rng.choice(["\n", "\r\n"])
    return (newline.join(lines) + rng.choice([newline, ""])).encode(
        rng.choice(["utf-8", "utf-8-sig", "latin1"])
    )


def make_complete_delivery(**contents: bytes) -> dict[str, bytes]:
    """Build a complete delivery keyed by file name. Required tables default to a header and one record."""
    tables = dict.fromkeys(REQUIRED_TABLES, b"id\n1\n") | contents
    return {f"{table}.csv": content for table, content in tables.items()}


def write_folder(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def write_drops(folder: Path, drops: dict[int, dict[str, bytes]]) -> str:
    rows = [
        (drop_id, name, content)
        for drop_id, files in drops.items()
        for name, content in files.items()
    ]
    folder.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(DROP_SCHEMA.names, row)) for row in rows], DROP_SCHEMA
    )
    pq.write_table(table, folder / "csv_drops.parquet")
    return str(folder)


def read_drop_files(drops_dir: str) -> dict[int, dict[str, bytes]]:
    drops: dict[int, dict[str, bytes]] = {}
    for file in pq.read_table(f"{drops_dir}/csv_drops.parquet").to_pylist():
        drops.setdefault(file["drop_id"], {})[file["file_name"]] = file["content"]
    return drops


def read_accepted_files(drops_dir: str) -> dict[tuple[int, str], ParsedCsv]:
    """Parse the known table files in every complete drop, keyed by drop ID and table name."""
    return {
        (drop_id, table): parse_reference_csv(files[f"{table}.csv"])
        for drop_id, files in read_drop_files(drops_dir).items()
        if all(f"{table}.csv" in files for table in REQUIRED_TABLES)
        for table in KNOWN_TABLES
        if f"{table}.csv" in files
    }


def make_edge_case_drops() -> dict[int, dict[str, bytes]]:
    """Build complete drops with edge-case files, plus drops with missing or misnamed required files."""
    drops = {
        -seed: make_complete_delivery(
            geolocation=make_edge_case_csv(seed),
            order_reviews=make_edge_case_csv(seed + 100),
        )
        for seed in range(1, 25)
    }
    drops[-100] = {
        "Orders.csv": b"order_id\n1\n",
        "notes.txt": b"",
        "order_reviews.csv": make_edge_case_csv(0),
    }
    drops[-101] = {
        "orders.csv": b"\n\n",
        "order_reviews.csv": b"",
        "customers.csv": b"Customer Id,customer-id,extra\n",
    }
    return drops
