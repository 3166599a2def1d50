"""Column expressions for parsing the CSV dialect of the exports.

Fields are comma-delimited and records end in LF or CRLF. A field that starts with a double quote may contain
commas, line breaks and doubled quotes. Quotes anywhere else, and backslashes, are literal characters.

Spark's CSV reader is not used because it requires the same header and encoding for all files, cannot read files
stored in a table column, assigns each multi-line file to a single task and silently accepts unclosed quotes. All
quantifiers below are possessive, so matching takes linear time and constant stack space on input of any length.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    expr,
    get,
    is_valid_utf8,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    translate,
    when,
)

UTF8 = "utf-8"
LATIN1 = "latin1"

# Field values that export tools write for a missing value.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
_NULL_TOKENS_SQL = ", ".join(
    f"'{quote}{token}{quote}'" for token in NULL_TOKENS for quote in ("", '"')
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\n]*+'
# An unclosed quote consumes the rest of the input and is detected later by `is_complete_record`.
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+[^,\n]*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_RECORD_END = r"(?:\n|\z)"
_HEADER = rf"\A(?:\r?\n)*+({_RECORD}){_RECORD_END}"


def is_utf8(content: Column) -> Column:
    """Return whether the bytes are valid UTF-8."""
    return is_valid_utf8(content.cast("string"))


def decode(content: Column, is_utf8_file: Column) -> Column:
    """Decode the bytes as UTF-8 if their entire source file is valid UTF-8, otherwise as Latin-1."""
    return when(is_utf8_file, content.cast("string")).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def strip_bom(file_text: Column) -> Column:
    """Remove the byte order mark (BOM) that some tools prepend to UTF-8 files."""
    return regexp_replace(file_text, r"\A\x{FEFF}", "")


def strip_carriage_return(record: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def extract_header(file_text: Column) -> Column:
    """Return the file's first non-empty record, or ``''`` if there is none."""
    return strip_carriage_return(regexp_extract(file_text, _HEADER, 1))


def split_record_blocks(file_text: Column, records_per_block: int) -> Column:
    """Split the text after the header into blocks at record boundaries. Always returns at least one block."""
    body = regexp_replace(file_text, _HEADER, "")
    blocks = regexp_extract_all(
        body, lit(rf"(?:{_RECORD}{_RECORD_END}){{1,{records_per_block}}}+"), 0
    )
    # A file cannot have more records than bytes, so small files can skip the regex scan.
    return when(octet_length(file_text) <= records_per_block, array(body)).otherwise(
        blocks
    )


def split_records(block: Column) -> Column:
    """Split a block into records and empty lines, preserving the CR of CRLF line endings."""
    quote_aware_records = regexp_extract_all(
        block, lit(rf"({_RECORD}){_RECORD_END}"), 1
    )
    return when(block.contains('"'), quote_aware_records).otherwise(split(block, "\n"))


def is_complete_record(record: Column) -> Column:
    """Return whether every quoted field in the record is closed."""
    return ~record.contains('"') | record.rlike(
        rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
    )


def completes_record(line: Column) -> Column:
    """Return whether a line that starts inside a quoted field terminates its record."""
    return line.rlike(rf'\A{_QUOTED_CONTENT}"[^,\n]*+(?:,{_CLOSED_FIELD})*+\z')


def split_fields(record: Column) -> Column:
    """Split a complete record into raw fields, preserving quotes. An empty line has no fields."""
    matches = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return (
        when(record == "", array())
        .when(record.contains('"'), matches)
        .otherwise(split(record, ","))
    )


def count_fields(record: Column) -> Column:
    """Count the fields in a complete, non-empty record. Only records with quotes need to be split."""
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(record.contains('"'), size(split_fields(record))).otherwise(
        comma_count + 1
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_CONTENT})"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def count_non_null_fields(fields_col: str) -> Column:
    """Count the raw fields in an array column that are not null tokens."""
    return expr(
        f"size(filter({fields_col}, field -> field NOT IN ({_NULL_TOKENS_SQL})))"
    )


def select_fields(
    records_df: DataFrame, names: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Project each record's raw ``fields`` into named string columns, using its file's header in ``columns``.

    Values are not trimmed. Null tokens (quoted or unquoted), columns missing from the file and missing trailing
    fields all become null. The ``passthrough_cols`` come first in the output.
    """
    aliases = {f"field_{index}": name for index, name in enumerate(names)}
    raw_df = records_df.withColumns(
        {
            alias: get("fields", (array_position("columns", name) - 1).cast("int"))
            for alias, name in aliases.items()
        }
    )
    values = (
        when(expr(f"{alias} NOT IN ({_NULL_TOKENS_SQL})"), _unquote(col(alias)))
        for alias in aliases
    )
    return raw_df.select(*passthrough_cols, *values).toDF(*passthrough_cols, *names)


def parse_header_names(header: Column) -> Column:
    """Parse a header record into unquoted column names."""
    return transform(split_fields(header), _unquote)


def normalise_names(names: Column) -> Column:
    """Trim and lowercase header names, replacing each space or hyphen with ``_``."""

    def normalise(name: Column) -> Column:
        # Spark's lower() takes seconds to load its Unicode tables on each executor, so skip it for ASCII names.
        case_folded = when(octet_length(name) > length(name), lower(name)).otherwise(
            name
        )
        trimmed = regexp_replace(case_folded, r"(?U)\A\s+|\s+\z", "")
        return translate(trimmed, f" -{ascii_uppercase}", f"__{ascii_lowercase}")

    return transform(names, normalise)


def has_duplicates(names: Column) -> Column:
    """Return whether the array contains duplicate names."""
    return size(array_distinct(names)) < size(names)


def defect(columns: Column, is_complete: Column, field_count: Column) -> Column:
    """Return the first validation error for a file's header, quoting and field count, or null if it is valid."""
    return (
        when(size(columns) == 0, "has no header")
        .when(~is_complete, "has an unclosed quote")
        .when(has_duplicates(columns), "has colliding column names")
        .when(
            field_count > size(columns), "has a record with more fields than its header"
        )
    )
