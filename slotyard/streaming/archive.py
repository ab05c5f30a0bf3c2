"""Archiving the record stream before the stream forgets its records.

Each micro-batch is decoded once and written to two places: usable records to the
archive, the others with a reason to the quarantine. Both are partitioned by arrival
hour and micro-batch. A micro-batch that runs again after a failure, whether it came
to the first write, the second or neither, replaces its own partitions, so every
record is kept exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotyard.functions.slots import batch_hour_of
from slotyard.operators.metrics import metric_columns
from slotyard.streaming.decode import RECORD_KEYS, decode_records, failure_reason

PARTITIONS = ("arrival_hour", "batch_id")

ARCHIVED = ("record_seq BIGINT, partition_key STRING, arrived_at TIMESTAMP, valid BOOLEAN, id INT, name STRING, "
            "address STRING, lon DOUBLE, lat DOUBLE, elevation INT, arrival_hour TIMESTAMP, batch_id BIGINT")
QUARANTINED = ("record_seq BIGINT, partition_key STRING, arrived_at TIMESTAMP, reason STRING, data STRING, "
               "arrival_hour TIMESTAMP, batch_id BIGINT")


def write_part(rows: DataFrame, target: str) -> None:
    """Write a micro-batch's rows, replacing the partitions that an earlier try left."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "gzip").partitionBy(*PARTITIONS).parquet(target))


def _archive_writer(archive: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = (decode_records(batch, (*RECORD_KEYS, "data")).withColumn("reason", failure_reason())
                   .withColumn("arrival_hour", batch_hour_of("arrived_at"))
                   .withColumn("batch_id", F.lit(batch_id).cast("bigint"))).persist()
        try:
            write_part(decoded.where("reason IS NULL").drop("data", "reason"), archive)
            write_part(decoded.where("reason IS NOT NULL")
                       .select(*RECORD_KEYS, "reason", "data", *PARTITIONS), quarantine)
        finally:
            decoded.unpersist()
    return write


def run_stream_archive(records: DataFrame, archive: str, quarantine: str, checkpoint: str,
                       available_now: bool = True):
    """Start archiving a record stream; returns the StreamingQuery."""
    writer = (records.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_archive_writer(archive, quarantine)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Archived records with their ``arrival_hour``; a filter on it reads those hours alone."""
    return spark.read.schema(ARCHIVED).parquet(archive)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.schema(QUARANTINED).parquet(quarantine)


def archive_report(archived: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per arrival hour: records archived and quarantined, stations, and elevation metrics."""
    kept = archived.groupBy("arrival_hour").agg(
        F.count(F.lit(1)).alias("archived"), F.count_distinct("id").alias("stations"), *metric_columns())
    bad = quarantined.groupBy("arrival_hour").agg(F.count(F.lit(1)).alias("quarantined"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return kept.join(bad, "arrival_hour", "full").select(
        "arrival_hour", count("archived"), count("quarantined"), count("stations"),
        "min_elevation", "max_elevation", "average_elevation")
