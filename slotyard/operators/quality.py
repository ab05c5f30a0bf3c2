"""Data-quality reports over delivered station files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotyard.schema import STATION_FIELDS, STATION_HEADER, STATION_SCHEMA
from slotyard.sources.csv_lines import (current_csv_lines, field_count, is_blank,
                                        text_fields, typed_fields)
from slotyard.sources.listing import current_csv_files, landing_state, lines_of

# A byte-order mark some producers put before the header.
BYTE_ORDER_MARK = "\uFEFF"

# Numbers a row needs to feed the metrics, with the reason a missing one gives.
REQUIRED_NUMBERS = (("id", "bad_id"), ("lon", "bad_lon"), ("lat", "bad_lat"),
                    ("elevation", "bad_elevation"))


def file_row_counts(slot_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Per current landing file (any name): lines, rows a CSV scan gives, and a class.

    Line counts are aggregated per ``file_id`` before the join, so only one row
    per file crosses the shuffle.
    """
    counts = (file_lines.groupBy("file_id")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count(F.when((F.col("line_no") > 1) & ~is_blank(F.col("text")), True))
                   .alias("rows")))
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("int")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("int")
    klass = (F.when(lines == 0, "empty").when(rows == 0, "no_rows").otherwise("data"))
    return (landing_state(slot_files).join(counts, "file_id", "left")
            .select("feed_id", "path", F.col("file_name").alias("source_file"), "file_id",
                    lines.alias("lines"), rows.alias("rows"), klass.alias("class")))


def headerless_files(slot_files: DataFrame, file_lines: DataFrame,
                     header: str = STATION_HEADER) -> DataFrame:
    """Current '.csv' files whose line 1 is not the header (letter case and one
    leading byte-order mark aside), so a header-skipping scan loses a row."""
    first_lines = file_lines.where(F.col("line_no") == 1)
    normalised = F.lower(F.regexp_replace(F.col("text"), "^" + BYTE_ORDER_MARK, ""))
    return (lines_of(current_csv_files(slot_files), first_lines)
            .where(normalised != F.lit(header.lower()))
            .select("feed_id", "source_file", F.col("text").alias("first_line")))


def data_lines(slot_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Lines a header-skipping CSV scan parses: line 2 on, blank lines left out."""
    return (current_csv_lines(slot_files, file_lines)
            .where((F.col("line_no") > 1) & ~is_blank(F.col("text"))))


def duplicate_lines(slot_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Data lines that occur more than once in the same file, with their count.

    Two stages, so that line text crosses the network only for likely copies.
    First each line is reduced to ``(file_id, xxhash64(text))`` and counted
    (combined on the map side, eight-byte keys); pairs seen more than once are
    the candidates. Then only the lines of candidate pairs are grouped by their
    exact text, so a hash collision never makes two different lines copies.
    """
    lines = data_lines(slot_files, file_lines).withColumn("_hash", F.xxhash64("text"))
    candidates = (lines.groupBy("file_id", "_hash").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") > 1).select("file_id", "_hash"))
    return (lines.join(candidates, ["file_id", "_hash"], "left_semi")
            .groupBy("feed_id", "source_file", "text")
            .agg(F.count(F.lit(1)).cast("int").alias("copies"))
            .where(F.col("copies") > 1))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines and add ``reason``: NULL for a clean row, else the first
    of 'short', 'bad_id', 'bad_lon', 'bad_lat', 'bad_elevation'."""
    parsed = lines.select("*", text_fields(F.col("text")).alias("_fields"))
    typed = parsed.select(*lines.columns, *typed_fields(F.col("_fields")))
    reason = F.when(field_count(F.col("text")) < len(STATION_FIELDS), "short")
    for name, why in REQUIRED_NUMBERS:
        reason = reason.when(F.col(name).isNull(), why)
    return typed.withColumn("reason", reason)


def clean_rows(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNull())
            .select("feed_id", "source_file", *STATION_FIELDS))


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNotNull())
            .select("feed_id", "source_file", "line_no", "text", "reason"))


def write_line_outcomes(slot_files: DataFrame, file_lines: DataFrame, target: str) -> None:
    """Classify every data line once and write clean rows and quarantined lines
    in one job, to ``<target>/outcome=clean`` and ``<target>/outcome=quarantine``.
    Clean rows drop the raw line text."""
    classified = classify_lines(data_lines(slot_files, file_lines))
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    (classified.withColumn("text", F.when(F.col("reason").isNotNull(), F.col("text")))
     .withColumn("outcome", outcome)
     .write.partitionBy("outcome").parquet(target))


def read_line_outcomes(spark, target: str) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` as written by ``write_line_outcomes``."""
    stations = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STATION_SCHEMA.fields)
    lines = spark.read.schema(f"feed_id long, source_file string, line_no int, text string, {stations}, "
                              "reason string, outcome string").parquet(target)
    return (clean_rows(lines.where(F.col("outcome") == "clean")),
            quarantined_lines(lines.where(F.col("outcome") == "quarantine")))


def null_counts_by_file(rows: DataFrame) -> DataFrame:
    """Per file: row count and NULL count of every station column."""
    nulls = [F.count(F.when(F.col(c).isNull(), True)).alias(f"null_{c}") for c in STATION_FIELDS]
    return rows.groupBy("feed_id", "source_file").agg(F.count(F.lit(1)).alias("rows"), *nulls)
