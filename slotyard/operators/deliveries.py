"""Reports on the delivery history of the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotyard.functions.slots import (batch_hour_of, seconds_between, slot_end_of,
                                      slot_name_of_ts, slot_ts_of_name)
from slotyard.schema import LATE_AFTER_SECONDS, SLOT_MINUTES
from slotyard.sources.listing import landing_deliveries, landing_state


def slot_keys(slot_files: DataFrame, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Each listed file with its slot, batch hour, slot of the hour and canonical name.

    All four are NULL for names that are not slot names.
    """
    ts = slot_ts_of_name("file_name", slot_minutes)
    return (slot_files.select("file_id", "file_name", ts.alias("slot_ts"))
            .select("file_id", "file_name", "slot_ts",
                    batch_hour_of("slot_ts").alias("batch_hour"),
                    (F.minute("slot_ts") / F.lit(slot_minutes)).cast("int").alias("slot"),
                    F.when(F.col("slot_ts").isNotNull(), slot_name_of_ts("slot_ts"))
                    .alias("canonical_name")))


def file_manifest(slot_files: DataFrame) -> DataFrame:
    """The files in each landing folder now, with their current delivery."""
    return landing_state(slot_files).select(
        "feed_id", "path", F.col("file_name").alias("source_file"), "file_id",
        F.col("byte_size").alias("length"), "delivered_at")


def input_gate(feeds: DataFrame, slot_files: DataFrame) -> DataFrame:
    """Per feed: how many distinct paths its landing folder holds, and whether
    the batch may start (at least one)."""
    counts = landing_state(slot_files).groupBy("feed_id").agg(F.count(F.lit(1)).alias("n"))
    file_count = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (feeds.select("feed_id").join(counts, "feed_id", "left")
            .select("feed_id", file_count.alias("file_count"),
                    (file_count > 0).alias("ready")))


def redelivered_files(slot_files: DataFrame) -> DataFrame:
    """Landing paths delivered more than once, with the current delivery."""
    return (landing_state(slot_files).where(F.col("deliveries") > 1)
            .select("feed_id", "path", "deliveries", "first_delivered_at",
                    F.col("delivered_at").alias("last_delivered_at"),
                    F.col("file_id").alias("current_file_id"),
                    F.col("byte_size").alias("current_byte_size")))


def unexpected_files(slot_files: DataFrame, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Landing deliveries whose names are not slot names.

    ``read_as_csv`` marks those a ``*.csv`` scan still reads.
    """
    return (landing_deliveries(slot_files)
            .where(slot_ts_of_name("file_name", slot_minutes).isNull())
            .select("file_id", "feed_id", "file_name", "byte_size",
                    F.col("file_name").endswith(".csv").alias("read_as_csv")))


def slot_file_delays(slot_files: DataFrame, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Every landing delivery of a slot file with its delay after the slot ended."""
    ts = slot_ts_of_name("file_name", slot_minutes)
    return (landing_deliveries(slot_files)
            .select("file_id", "feed_id", "file_name", ts.alias("slot_ts"), "delivered_at")
            .where(F.col("slot_ts").isNotNull())
            .withColumn("delay_seconds",
                        seconds_between("delivered_at", slot_end_of("slot_ts", slot_minutes))))


def late_deliveries(slot_files: DataFrame, late_after_seconds: float = LATE_AFTER_SECONDS,
                    slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Slot files that reached landing more than ``late_after_seconds`` after the slot ended."""
    return (slot_file_delays(slot_files, slot_minutes)
            .where(F.col("delay_seconds") > late_after_seconds))


def delivery_delay_by_feed(slot_files: DataFrame,
                           late_after_seconds: float = LATE_AFTER_SECONDS,
                           slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Per feed: count, lowest, highest and mean delay of slot-file deliveries,
    and how many were late."""
    delay = F.col("delay_seconds")
    return (slot_file_delays(slot_files, slot_minutes).groupBy("feed_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min(delay).alias("min_delay_seconds"),
                 F.max(delay).alias("max_delay_seconds"),
                 F.avg(delay).alias("avg_delay_seconds"),
                 F.count(F.when(delay > late_after_seconds, True)).alias("late")))
