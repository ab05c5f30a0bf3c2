"""Running elevation metrics over the record stream.

The aggregation state is exact (minimum, maximum, sum and count per group), so
once every record is read the result equals the batch result, and a restart
from the checkpoint resumes from the committed state. Results leave through
``foreachBatch`` into folders keyed by the micro-batch id: a micro-batch that
is run again after a failure rewrites its own folder, so nothing is counted
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotyard.operators.metrics import metric_columns
from slotyard.streaming.decode import with_elevation

STREAM_RECORD_SCHEMA = ("record_seq BIGINT, stream_name STRING, shard_id STRING, "
                        "arrived_at TIMESTAMP, partition_key STRING, data STRING")


def read_record_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The record table as a stream of Parquet files."""
    reader = spark.readStream.schema(StructType.fromDDL(STREAM_RECORD_SCHEMA))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def running_metrics(records: DataFrame) -> DataFrame:
    """One row: the three metrics and ``records``, bad records included."""
    return with_elevation(records).agg(*metric_columns(),
                                       F.count(F.lit(1)).alias("records"))


def running_metrics_by_key(records: DataFrame) -> DataFrame:
    """Per ``partition_key``: ``records`` and the three metrics."""
    return (with_elevation(records).groupBy("partition_key")
            .agg(F.count(F.lit(1)).alias("records"), *metric_columns()))


def snapshot_writer(folder: str):
    """Writes each micro-batch to a folder of its own, which a second try replaces."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{folder}/batch={batch_id}"))
    return write


def run_stream_metrics(records: DataFrame, output: str, checkpoint: str,
                       by_key: bool = False, available_now: bool = True):
    """Start the running metrics; returns the StreamingQuery.

    Global metrics are one state row and are written whole each micro-batch
    (complete mode). Per-key metrics are written as the keys that changed
    (update mode), so each micro-batch writes only what it touched.
    """
    result = running_metrics_by_key(records) if by_key else running_metrics(records)
    writer = (result.writeStream.outputMode("update" if by_key else "complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(snapshot_writer(output)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_stream_metrics(spark: SparkSession, output: str, by_key: bool = False) -> DataFrame:
    """The latest result: the newest micro-batch's row, or per key its newest update."""
    updates = spark.read.parquet(output)
    if by_key:
        cols = ["records", "min_elevation", "max_elevation", "average_elevation"]
        latest = F.max_by(F.struct(*cols), "batch_id").alias("latest")
        return (updates.groupBy("partition_key").agg(latest)
                .select("partition_key", *[F.col(f"latest.{c}").alias(c) for c in cols]))
    newest = updates.agg(F.max("batch_id").alias("batch_id"))
    return (updates.join(newest, "batch_id")
            .select("min_elevation", "max_elevation", "average_elevation", "records"))
