"""The station CSV scan over real files, as the batch job reads a landing folder.

``spark.read.csv`` with the fixed schema: fields are read as text with the same
quoting options as the line-based scan and typed by the same strict rules, and
each file's header line is skipped. Spark splits large files across tasks and
tells each row's file through the ``_metadata`` column, so the file list never
passes through the driver.

One difference from the line-based scan: Spark takes a file's first non-blank
line as its header, so a file whose first line is blank loses its first data
line instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from slotyard.schema import STATION_FIELDS
from slotyard.sources.csv_lines import CSV_OPTIONS, typed_fields

TEXT_SCHEMA = StructType([StructField(name, StringType()) for name in STATION_FIELDS])


def _typed_rows(raw: DataFrame, feed_id: int | None) -> DataFrame:
    fields = F.struct(*[F.col(c) for c in STATION_FIELDS])
    feed = [] if feed_id is None else [F.lit(feed_id).cast("bigint").alias("feed_id")]
    return raw.select(*feed, F.col("_metadata.file_path").alias("path"),
                      F.col("_metadata.file_name").alias("source_file"),
                      *typed_fields(fields))


def read_station_files(spark: SparkSession, paths: str | list[str],
                       header: bool = True, feed_id: int | None = None) -> DataFrame:
    """Station rows of every file under ``paths`` (folders or globs such as
    ``landing/*.csv``): ``path, source_file`` and the six typed fields, led by
    a constant ``feed_id`` when one is given (the conversion partitions by it)."""
    raw = (spark.read.schema(TEXT_SCHEMA).options(**CSV_OPTIONS)
           .option("header", header).csv(paths))
    return _typed_rows(raw, feed_id)


def read_station_file_stream(spark: SparkSession, folder: str, header: bool = True,
                             file_glob: str | None = "*.csv",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows from files arriving in ``folder``, as a stream; the file
    source's checkpoint remembers which files were read."""
    reader = (spark.readStream.schema(TEXT_SCHEMA).options(**CSV_OPTIONS)
              .option("header", header))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _typed_rows(reader.csv(folder), None)
