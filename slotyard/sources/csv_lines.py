"""The station CSV scan, over file lines.

Each line of a delivered file is parsed on its own with Spark's CSV parser
(``from_csv``): comma separator, double-quote quoting with ``""`` for a quote,
spaces kept, missing fields NULL and extra fields ignored. Fields bind to the
fixed station schema by position and are then typed strictly (see
``slotyard.functions.numbers``). The parse runs inside the JVM, line by line,
so it scales with the number of lines and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotyard.functions.numbers import strict_double, strict_int
from slotyard.schema import STATION_FIELDS, STATION_SCHEMA
from slotyard.sources.listing import current_csv_files, lines_of

# Reader options for station files: quotes escape themselves, spaces are kept.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The six station fields as text, in file order.
TEXT_FIELDS_DDL = ", ".join(f"{name} STRING" for name in STATION_FIELDS)

# A well-formed quoted field, which may hold commas.
QUOTED_FIELD_PATTERN = r'(^|,)"(?:[^"]++|"")*+"(?=,|$)'

# A line with nothing but spaces or control characters gives no row, as in
# Spark's file-based CSV reader.
BLANK_LINE_PATTERN = r"^[\x00-\x20]*$"

_TYPERS = {"int": strict_int, "double": strict_double}


def is_blank(text: Column) -> Column:
    return text.rlike(BLANK_LINE_PATTERN)


def field_count(text: Column) -> Column:
    """Number of comma-separated fields, commas inside quotes not counted."""
    return F.size(F.split(F.regexp_replace(text, QUOTED_FIELD_PATTERN, "$1"), ",", -1))


def text_fields(text: Column) -> Column:
    """The six fields of a line as a struct of strings."""
    return F.from_csv(text, TEXT_FIELDS_DDL, CSV_OPTIONS)


def typed_fields(fields: Column) -> list[Column]:
    """Type the text fields by the station schema; empty text is NULL."""
    out = []
    for field in STATION_SCHEMA.fields:
        raw = fields.getField(field.name)
        kind = field.dataType.simpleString()
        if kind == "string":
            value = F.nullif(raw, F.lit(""))
        else:
            value = _TYPERS[kind](raw)
        out.append(value.alias(field.name))
    return out


def parse_station_lines(lines: DataFrame, keep: tuple[str, ...],
                        drop_first_line: bool = True, text: str = "text") -> DataFrame:
    """Station rows from CSV lines: ``keep`` columns plus the six fields.

    ``drop_first_line`` drops line 1 of every file, header or not. Blank lines
    give no row.
    """
    rows = lines.where(~is_blank(F.col(text)))
    if drop_first_line:
        rows = rows.where(F.col("line_no") > 1)
    parsed = rows.select(*keep, text_fields(F.col(text)).alias("_fields"))
    return parsed.select(*keep, *typed_fields(F.col("_fields")))


def current_csv_lines(slot_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Lines of the landing files a ``*.csv`` scan reads:
    ``feed_id, source_file, file_id, line_no, text``."""
    return lines_of(current_csv_files(slot_files), file_lines)


def csv_scan(slot_files: DataFrame, file_lines: DataFrame,
             drop_first_line: bool = True, with_line_no: bool = False) -> DataFrame:
    """All current landing '.csv' files as one station table.

    ``feed_id, source_file, id, name, address, lon, lat, elevation``; each
    file's first line is dropped unless ``drop_first_line`` is false.
    ``with_line_no`` keeps each row's ``line_no`` as well, which the
    partitioned writers use to split very large files.
    """
    keep = ("feed_id", "source_file", "line_no") if with_line_no else ("feed_id", "source_file")
    return parse_station_lines(current_csv_lines(slot_files, file_lines), keep=keep,
                               drop_first_line=drop_first_line)


def csv_scan_headerless(slot_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """The same files with every line read as data, header lines included."""
    return csv_scan(slot_files, file_lines, drop_first_line=False)
