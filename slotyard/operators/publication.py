"""From delivered files to the record stream: how long publishing took."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotyard.sources.listing import landing_deliveries


def publication_delay(slot_files: DataFrame, publish_log: DataFrame, stream_records: DataFrame) -> DataFrame:
    """Per landing delivery of a non-empty '.csv' file: its records on the stream, and the
    least, greatest and mean delay from delivery to arrival in seconds.

    The log may name a record several times for one file, which then counts once. Entries
    without a record, or naming one that the stream does not have, are ignored.
    Files without records have 0 and NULL delays.
    """
    files = (landing_deliveries(slot_files)
             .where(F.col("file_name").endswith(".csv") & (F.col("byte_size") > 0))
             .select("file_id", "feed_id", "file_name", "delivered_at"))
    sent = publish_log.where("record_seq IS NOT NULL").select("file_id", "record_seq").distinct()
    arrivals = (sent.join(stream_records.select("record_seq", "arrived_at"), "record_seq")
                .groupBy("file_id")
                .agg(F.count(F.lit(1)).alias("records"), F.min("arrived_at").alias("first"),
                     F.max("arrived_at").alias("last"),
                     F.avg(F.unix_micros("arrived_at").cast("decimal(20,0)")).alias("mean_micros")))
    delivered = F.unix_micros("delivered_at")
    seconds = lambda micros: ((micros - delivered) / 1_000_000).cast("double")
    return (files.join(arrivals, "file_id", "left")
            .select("file_id", "feed_id", "file_name", "delivered_at",
                    F.coalesce("records", F.lit(0)).alias("records"),
                    seconds(F.unix_micros("first")).alias("min_delay_seconds"),
                    seconds(F.unix_micros("last")).alias("max_delay_seconds"),
                    seconds(F.col("mean_micros")).alias("avg_delay_seconds")))
