"""Expected slots, what was delivered for them, and what upstream can restore.

A feed's calendar is every slot start from ``active_from`` (inclusive) to
``active_until`` (exclusive, NULL meaning the end of the range), clipped to a
report range. It is generated per feed with ``explode(sequence(...))``, so its
size is feeds times slots in the range and never depends on the file volume.

``slot_status`` attaches to each calendar slot what the landing zone holds for
it and whether the upstream copy can restore it. Both inputs are reduced to
one row per (feed_id, slot_ts) before they meet the calendar, and both joins
use the same keys, so the calendar is partitioned once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotyard.functions.slots import (align_up_to_slot, batch_hour_of, hour_of_request,
                                      seconds_between, slot_end_of, slot_index_of,
                                      slot_interval, slot_name_of_ts, slot_ts_of_name)
from slotyard.functions.times import utc_timestamp
from slotyard.schema import LATE_AFTER_SECONDS, SLOT_MINUTES
from slotyard.sources.listing import landing_state, upstream_by_name

SLOT_KEYS = ["feed_id", "slot_ts"]


def slots_per_hour(slot_minutes: int = SLOT_MINUTES) -> int:
    return 60 // slot_minutes


def spread_feeds(feeds: DataFrame) -> DataFrame:
    """Feeds spread over all shuffle partitions, so that generating their
    calendars does not fall to the single task that reads a small feeds table.
    The explicit number keeps adaptive execution from merging them into one."""
    partitions = int(feeds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return feeds.repartition(partitions, "feed_id")


def feed_calendar(feeds: DataFrame, start: str | datetime, end: str | datetime,
                  slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """``feed_id, slot_ts, batch_hour, file_name``: every expected slot in
    ``[start, end)`` of every feed, with the slot file's name."""
    lo = align_up_to_slot(F.greatest(F.col("active_from"), utc_timestamp(start)), slot_minutes)
    hi = F.least(F.coalesce(F.col("active_until"), utc_timestamp(end)), utc_timestamp(end))
    last = hi - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0.000001))
    slots = F.when(lo < hi, F.sequence(lo, last, slot_interval(slot_minutes)))
    return (spread_feeds(feeds).select("feed_id", F.explode(slots).alias("slot_ts"))
            .select("feed_id", "slot_ts", batch_hour_of("slot_ts").alias("batch_hour"),
                    slot_name_of_ts("slot_ts").alias("file_name")))


def landing_slots(slot_files: DataFrame, late_after_seconds: float = LATE_AFTER_SECONDS,
                  slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """What the landing zone holds per (feed_id, slot_ts), from current files
    with slot names: ``delivered`` (a non-empty file), ``late`` and
    ``redelivered`` (of the current file)."""
    current = (landing_state(slot_files)
               .withColumn("slot_ts", slot_ts_of_name("file_name", slot_minutes))
               .where(F.col("slot_ts").isNotNull()))
    delay = seconds_between("delivered_at", slot_end_of("slot_ts", slot_minutes))
    return (current.groupBy(*SLOT_KEYS)
            .agg(F.max(F.col("byte_size") > 0).alias("delivered"),
                 F.max(delay > late_after_seconds).alias("late"),
                 F.max(F.col("deliveries") > 1).alias("redelivered")))


def upstream_slots(slot_files: DataFrame, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """The latest upstream copy of each slot file: ``feed_id, slot_ts,
    upstream_file_id, upstream_byte_size``."""
    return (upstream_by_name(slot_files)
            .withColumn("slot_ts", slot_ts_of_name("file_name", slot_minutes))
            .where(F.col("slot_ts").isNotNull())
            .select(*SLOT_KEYS, F.col("file_id").alias("upstream_file_id"),
                    F.col("byte_size").alias("upstream_byte_size")))


def attach_status(slots: DataFrame, slot_files: DataFrame,
                  late_after_seconds: float = LATE_AFTER_SECONDS,
                  slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Add delivery and restore status to rows keyed by (feed_id, slot_ts).

    Adds ``has_file, delivered, empty, absent, late, redelivered, restored,
    upstream_file_id``. A slot is restored when it is not delivered and the
    latest upstream copy of its file is not empty.
    """
    landing = landing_slots(slot_files, late_after_seconds, slot_minutes).withColumn(
        "has_file", F.lit(True))
    joined = (slots.join(landing, SLOT_KEYS, "left")
              .join(upstream_slots(slot_files, slot_minutes), SLOT_KEYS, "left"))
    has_file = F.coalesce(F.col("has_file"), F.lit(False))
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    restored = ~delivered & F.coalesce(F.col("upstream_byte_size") > 0, F.lit(False))
    return (joined
            .withColumn("has_file", has_file)
            .withColumn("delivered", delivered)
            .withColumn("empty", has_file & ~delivered)
            .withColumn("absent", ~has_file)
            .withColumn("late", F.coalesce(F.col("late"), F.lit(False)))
            .withColumn("redelivered", F.coalesce(F.col("redelivered"), F.lit(False)))
            .withColumn("restored", restored)
            .withColumn("upstream_file_id", F.when(restored, F.col("upstream_file_id")))
            .drop("upstream_byte_size"))


def slot_status(feeds: DataFrame, slot_files: DataFrame, start, end,
                late_after_seconds: float = LATE_AFTER_SECONDS,
                slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Every calendar slot with its delivery and restore status."""
    return attach_status(feed_calendar(feeds, start, end, slot_minutes), slot_files,
                         late_after_seconds, slot_minutes)


def missing_slots(status: DataFrame) -> DataFrame:
    """Calendar slots that no non-empty landing file covers."""
    return (status.where(~F.col("delivered"))
            .select("feed_id", "slot_ts", "batch_hour", "file_name"))


def backfill_slots(status: DataFrame) -> DataFrame:
    """Each missing slot, and whether the upstream copy restores it."""
    return (status.where(~F.col("delivered"))
            .select("feed_id", "slot_ts", "restored", "upstream_file_id"))


def _count(flag: str):
    return F.count(F.when(F.col(flag), True)).cast("int")


def batch_completeness(status: DataFrame, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Per feed and calendar hour: distinct delivered slots, and whether all are there."""
    return (status.groupBy("feed_id", "batch_hour")
            .agg(_count("delivered").alias("slot_count"))
            .withColumn("complete", F.col("slot_count") == slots_per_hour(slot_minutes)))


def completeness_after_backfill(status: DataFrame,
                                slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Per feed and calendar hour: delivered, restored and still-missing slots,
    and completeness before and after the backfill."""
    full = slots_per_hour(slot_minutes)
    still_missing = F.count(F.when(~F.col("delivered") & ~F.col("restored"), True)).cast("int")
    return (status.groupBy("feed_id", "batch_hour")
            .agg(_count("delivered").alias("delivered_slots"),
                 _count("restored").alias("restored_slots"),
                 still_missing.alias("missing_slots"))
            .withColumn("complete_before", F.col("delivered_slots") == full)
            .withColumn("complete_after", F.col("missing_slots") == 0))


def delivery_report_by_hour(status: DataFrame) -> DataFrame:
    """One operations line per feed and calendar hour."""
    return (status.groupBy("feed_id", "batch_hour")
            .agg(_count("delivered").alias("delivered"),
                 _count("empty").alias("empty"),
                 _count("absent").alias("absent"),
                 _count("restored").alias("restorable"),
                 _count("late").alias("late"),
                 _count("redelivered").alias("redelivered")))


def missing_slot_runs(status: DataFrame, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Outage windows: maximal runs of one feed's consecutive missing slots.

    Gaps and islands: along a feed's missing slots in time order, slot index
    minus row number is constant exactly within a run. A feed's missing slots
    are bounded by its calendar, so each window partition stays small.
    """
    order = Window.partitionBy("feed_id").orderBy("slot_ts")
    run_key = slot_index_of("slot_ts", slot_minutes) - F.row_number().over(order)
    return (status.where(~F.col("delivered")).select("feed_id", "slot_ts")
            .withColumn("run_key", run_key)
            .groupBy("feed_id", "run_key")
            .agg(F.min("slot_ts").alias("run_start"),
                 F.max("slot_ts").alias("last_slot"),
                 F.count(F.lit(1)).cast("int").alias("slots"))
            .select("feed_id", "run_start",
                    slot_end_of("last_slot", slot_minutes).alias("run_end"), "slots"))


def feed_coverage(feeds: DataFrame, status: DataFrame,
                  slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Per feed: expected, delivered, restored and still-missing slots, the
    delivered share, and hours with every slot delivered."""
    hours = (status.groupBy("feed_id", "batch_hour")
             .agg(F.count(F.lit(1)).alias("expected"),
                  _count("delivered").alias("delivered"),
                  _count("restored").alias("restored")))
    per_feed = (hours.groupBy("feed_id")
                .agg(F.sum("expected").alias("expected"),
                     F.sum("delivered").alias("delivered"),
                     F.sum("restored").alias("restored"),
                     F.count(F.when(F.col("delivered") == slots_per_hour(slot_minutes), True))
                     .alias("complete")))
    zero = F.lit(0)
    expected = F.coalesce(F.col("expected"), zero).cast("int")
    delivered = F.coalesce(F.col("delivered"), zero).cast("int")
    restored = F.coalesce(F.col("restored"), zero).cast("int")
    return (feeds.select("feed_id").join(per_feed, "feed_id", "left")
            .select("feed_id", expected.alias("expected_slots"),
                    delivered.alias("delivered_slots"), restored.alias("restored_slots"),
                    (expected - delivered - restored).alias("missing_after"),
                    F.when(expected > 0, delivered / expected).alias("coverage"),
                    F.coalesce(F.col("complete"), zero).cast("int").alias("complete_hours")))


def request_slots(batch_requests: DataFrame, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """The slots of each requested batch hour: request columns plus
    ``batch_hour, slot_ts, file_name``. Requests whose hour cannot be read give no slot."""
    hour = hour_of_request("batch_date", "batch_hour")
    last = F.col("hour") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(60 - slot_minutes))
    return (batch_requests
            .select("request_id", "feed_id", "requested_at", "allow_incomplete",
                    hour.alias("hour"))
            .select("request_id", "feed_id", "requested_at", "allow_incomplete",
                    F.col("hour").alias("batch_hour"),
                    F.explode(F.sequence(F.col("hour"), last, slot_interval(slot_minutes)))
                    .alias("slot_ts"))
            .withColumn("file_name", slot_name_of_ts("slot_ts")))


def missing_in_requests(status: DataFrame) -> DataFrame:
    """From request slots with status: the undelivered ones and whether upstream
    restores each."""
    return (status.where(~F.col("delivered"))
            .select("request_id", "slot_ts", "file_name", "restored"))


def validate_batch_hour(batch_requests: DataFrame, slot_files: DataFrame,
                        slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Per request: the hour's slots missing from landing, and whether upstream
    can restore each."""
    return missing_in_requests(attach_status(request_slots(batch_requests, slot_minutes),
                                             slot_files, slot_minutes=slot_minutes))


def landing_copies(restorations: DataFrame, feeds: DataFrame, slot_files: DataFrame,
                   copied_at: str = "requested_at") -> DataFrame:
    """New landing deliveries for restored slots: each upstream file copied once
    into its feed's landing folder, in ``slot_files`` layout plus ``copied_from``.

    ``restorations`` needs ``feed_id, file_name, upstream_file_id`` and the
    ``copied_at`` column. A copy never arrives before a delivery that is already
    in landing, so it becomes the current one. Its ``file_id`` is the upstream
    one moved past all ids in use: unique, and the same if a task runs again.
    """
    upstream = slot_files.select(F.col("file_id").alias("upstream_file_id"), "byte_size")
    landed = (slot_files.where("zone = 'landing'").groupBy("feed_id", "file_name")
              .agg(F.max("delivered_at").alias("last_landed")))
    ids_in_use = slot_files.agg(F.max("file_id") - F.min("file_id") + 1).scalar()
    folder = F.regexp_replace(F.col("landing_dir"), "/+$", "")
    copies = (restorations.where(F.col("upstream_file_id").isNotNull())
              .groupBy("feed_id", "file_name", "upstream_file_id")
              .agg(F.min(copied_at).alias("copied_at")))
    return (copies.join(upstream, "upstream_file_id")
            .join(feeds.select("feed_id", "landing_dir"), "feed_id")
            .join(landed, ["feed_id", "file_name"], "left")
            .select((F.col("upstream_file_id") + ids_in_use).alias("file_id"), "feed_id",
                    F.lit("landing").alias("zone"),
                    F.concat(folder, F.lit("/"), F.col("file_name")).alias("path"),
                    "file_name", "byte_size",
                    F.greatest("copied_at", "last_landed").alias("delivered_at"),
                    F.col("upstream_file_id").alias("copied_from")))


def copied_lines(copies: DataFrame, file_lines: DataFrame) -> DataFrame:
    """The lines of ``landing_copies``, in ``file_lines`` layout."""
    ids = copies.select(F.col("file_id").alias("copy_id"), F.col("copied_from").alias("file_id"))
    return file_lines.join(ids, "file_id").select(F.col("copy_id").alias("file_id"), "line_no", "text")
