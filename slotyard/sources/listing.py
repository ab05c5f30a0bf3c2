"""What each zone holds now, derived from the delivery history.

A path delivered again replaces its earlier file, so the current file of a path
is its delivery with the latest ``delivered_at`` (ties: the larger
``file_id``). The choice is one grouped ``max`` over a struct, which Spark
aggregates partially on the map side, so a path delivered very often never
lands in one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANDING = "landing"
UPSTREAM = "upstream"

_DELIVERY_FIELDS = ("delivered_at", "file_id", "byte_size", "file_name", "path")


def latest_delivery(deliveries: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per key, the latest delivery with its history counts.

    Returns the key columns, the chosen delivery's fields, ``deliveries`` and
    ``first_delivered_at``.
    """
    fields = [f for f in _DELIVERY_FIELDS if f not in keys]
    latest = F.max(F.struct(*[F.col(f) for f in fields])).alias("current")
    return (deliveries.groupBy(*keys)
            .agg(latest,
                 F.count(F.lit(1)).alias("deliveries"),
                 F.min("delivered_at").alias("first_delivered_at"))
            .select(*keys, *[F.col(f"current.{f}").alias(f) for f in fields],
                    "deliveries", "first_delivered_at"))


def landing_deliveries(slot_files: DataFrame) -> DataFrame:
    return slot_files.where(F.col("zone") == LANDING)


def upstream_deliveries(slot_files: DataFrame) -> DataFrame:
    return slot_files.where(F.col("zone") == UPSTREAM)


def landing_state(slot_files: DataFrame) -> DataFrame:
    """The files in each feed's landing folder now: one row per (feed_id, path)."""
    return latest_delivery(landing_deliveries(slot_files), ("feed_id", "path"))


def upstream_by_name(slot_files: DataFrame) -> DataFrame:
    """The latest upstream copy of each file name, per feed."""
    return latest_delivery(upstream_deliveries(slot_files), ("feed_id", "file_name"))


def current_csv_files(slot_files: DataFrame) -> DataFrame:
    """Landing files a ``*.csv`` scan reads: name ends in '.csv', case-sensitive."""
    return (landing_state(slot_files)
            .where(F.col("file_name").endswith(".csv"))
            .select("feed_id", F.col("file_name").alias("source_file"), "file_id"))


def lines_of(files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """The lines of the given files, joined on ``file_id``.

    The planner broadcasts a file list below
    ``spark.sql.autoBroadcastJoinThreshold``, and the lines stream past it
    unshuffled. A longer list is a shuffle join, where adaptive execution splits
    any file whose lines make one task too large.
    """
    return file_lines.join(files, "file_id")
