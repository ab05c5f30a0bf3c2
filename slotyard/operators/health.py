"""A daily operations line per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotyard.functions.slots import slot_ts_of_name
from slotyard.operators.deliveries import slot_file_delays
from slotyard.operators.quality import classify_lines
from slotyard.schema import LATE_AFTER_SECONDS


def _share(part: str, whole: str):
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))


def feed_health_by_day(status: DataFrame, slot_files: DataFrame, data_lines: DataFrame,
                       late_after_seconds: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Per feed and UTC day of its calendar: the delivered share of the day's
    slots, the late share of the day's slot-file deliveries to landing (all
    deliveries, superseded ones included), and the bad share of the data lines
    of the day's current slot files.

    ``status`` is the calendar with slot status; ``data_lines`` the lines a
    header-skipping scan parses. Each share comes from its own aggregate per
    (feed, day), combined on the map side; the three small results are then
    joined on the calendar's days. A share is NULL when its base is empty.
    """
    calendar_days = (status.withColumn("day", F.to_date("slot_ts"))
                     .groupBy("feed_id", "day")
                     .agg(F.count(F.lit(1)).alias("slots"),
                          F.count(F.when(F.col("delivered"), True)).alias("delivered")))
    delays = (slot_file_delays(slot_files).withColumn("day", F.to_date("slot_ts"))
              .groupBy("feed_id", "day")
              .agg(F.count(F.lit(1)).alias("deliveries"),
                   F.count(F.when(F.col("delay_seconds") > late_after_seconds, True))
                   .alias("late")))
    lines = (classify_lines(data_lines)
             .withColumn("day", F.to_date(slot_ts_of_name("source_file")))
             .where(F.col("day").isNotNull())
             .groupBy("feed_id", "day")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.count(F.when(F.col("reason").isNotNull(), True)).alias("bad")))
    return (calendar_days.join(delays, ["feed_id", "day"], "left")
            .join(lines, ["feed_id", "day"], "left")
            .select("feed_id", "day",
                    _share("delivered", "slots").alias("delivered_share"),
                    _share("late", "deliveries").alias("late_share"),
                    _share("bad", "lines").alias("bad_line_share")))
