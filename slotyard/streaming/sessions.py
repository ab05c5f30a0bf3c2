"""When each station reports on the record stream, and when it falls silent.

Records of one station that arrive within one stretch of ``gap`` on the clock are never
further apart than ``gap``, so they belong to one session whatever else arrives. The stream
therefore keeps one small summary per station and stretch, combined before any
shuffle, and drops it once no record that old can arrive any more. Sessions are put together from
the summaries when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotyard.operators.metrics import min_max_columns
from slotyard.streaming.decode import decode_records
from slotyard.streaming.metrics import snapshot_writer

GAP_MINUTES = 60
# Records stay on the stream for 24 hours; the minute covers one read at the very end.
LATE_BY = "1441 minutes"

_SUMMARY = ("session_start", "session_end", "records", "min_elevation", "max_elevation")


def reporting_summaries(records: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Per station and clock stretch of ``gap_minutes``: first and last arrival, records and elevations."""
    decoded = decode_records(records, ("arrived_at",), (("id", "integer"), ("elevation", "integer")))
    return (decoded.where("id IS NOT NULL")
            .groupBy("id", F.window("arrived_at", f"{gap_minutes} minutes").alias("stretch"))
            .agg(F.min("arrived_at").alias("session_start"), F.max("arrived_at").alias("session_end"),
                 F.count(F.lit(1)).alias("records"), *min_max_columns()))


def joined_sessions(summaries: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions from summaries: each a longest series with no silence above ``gap_minutes``."""
    by_time = Window.partitionBy("id").orderBy("session_start")
    silence = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(by_time))
    starts = F.coalesce(silence > gap_minutes * 60_000_000, F.lit(True)).cast("int")
    return (summaries.withColumn("starts", starts).withColumn("session", F.sum("starts").over(by_time))
            .groupBy("id", "session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("records").alias("records"), F.min("min_elevation").alias("min_elevation"),
                 F.max("max_elevation").alias("max_elevation"))
            .select("id", *_SUMMARY))


def run_station_sessions(records: DataFrame, output: str, checkpoint: str,
                         gap_minutes: int = GAP_MINUTES, available_now: bool = True):
    """Start following the stations of a record stream; returns the StreamingQuery.

    Each micro-batch writes the summaries it changed to a folder of its own.
    """
    late = records.withWatermark("arrived_at", LATE_BY)
    writer = (reporting_summaries(late, gap_minutes).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(snapshot_writer(output)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_station_sessions(spark: SparkSession, output: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """All sessions so far: ``id, session_start, session_end, records, min_elevation, max_elevation``."""
    latest = F.max_by(F.struct(*_SUMMARY), "batch_id").alias("latest")
    summaries = (spark.read.parquet(output).groupBy("id", "stretch").agg(latest)
                 .select("id", "latest.*"))
    return joined_sessions(summaries, gap_minutes)
