"""Publishing station rows as stream records.

The files are read as a stream (Spark's file source, which remembers the
files it has read in its checkpoint); each row with an id becomes a record
``(partition_key, data)``, the key being the station id and the data the row's
fields as a JSON object. The records go to a file sink whose commit log makes
the output exactly once: a restart from the checkpoint neither loses nor
repeats a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotyard.schema import STATION_FIELDS
from slotyard.sources.csv_lines import parse_station_lines
from slotyard.sources.raw_zone import RAW_SCHEMA


def read_raw_stream(spark: SparkSession, raw_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw zone's files as a stream of lines."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(raw_dir).where("line_no > 0")


def read_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of file lines (``feed_id, source_file, line_no, text``) as a stream."""
    return spark.readStream.schema("feed_id long, source_file string, line_no int, text string").parquet(folder)


def station_records(rows: DataFrame, key: str = "id") -> DataFrame:
    """``partition_key, data`` for every row whose ``key`` is not NULL."""
    data = F.to_json(F.struct(*[F.col(c) for c in STATION_FIELDS]))
    return (rows.where(F.col(key).isNotNull())
            .select(F.col(key).cast("string").alias("partition_key"), data.alias("data")))


def publish_stream(lines: DataFrame, sink_dir: str, checkpoint: str,
                   available_now: bool = True):
    """Start publishing parsed rows of a line stream; returns the StreamingQuery."""
    rows = parse_station_lines(lines, keep=("feed_id", "source_file"))
    return publish_rows_stream(rows, sink_dir, checkpoint, available_now)


def publish_rows_stream(rows: DataFrame, sink_dir: str, checkpoint: str,
                        available_now: bool = True):
    """Start publishing an already typed row stream (for example
    ``slotyard.sources.csv_files.read_station_file_stream``)."""
    writer = (station_records(rows).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink_dir)


def read_published(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The records committed to the sink."""
    return spark.read.schema("partition_key string, data string").parquet(sink_dir)
