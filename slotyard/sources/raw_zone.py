"""The raw zone: a copy of delivered files, partitioned by file name.

Each file is stored as its lines, ``(feed_id, path, file_id, byte_size,
ingested_at, line_no, text)``, under ``source_file=<name>/``. Feeds deliver
files of the same names, one per slot, so the number of folders and data files follows the
calendar and the amount of data, not the number of deliveries.

Line 0 stands for the file itself. The copy ingested last is the file's content, even if it
has no lines, so a file delivered again replaces only itself. A delivery that is already the
content of its file is not written again, so ingesting the same deliveries twice changes
nothing. Data files are only ever added: a stream that reads the zone gets each copy once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from slotyard.sources.listing import landing_state, lines_of
from slotyard.sources.warehouse import read_if_written

RAW_SCHEMA = StructType([
    StructField("feed_id", LongType()),
    StructField("path", StringType()),
    StructField("file_id", LongType()),
    StructField("byte_size", LongType()),
    StructField("ingested_at", TimestampType()),
    StructField("line_no", IntegerType()),
    StructField("text", StringType()),
    StructField("source_file", StringType()),
])
# Two folders of a feed can hold files of the same name, so the path tells files apart.
_FILE = ("feed_id", "path")


def file_contents(files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Lines of the given deliveries (``feed_id, path, file_name, file_id,
    byte_size``) in raw-zone layout, and line 0 of each."""
    chosen = files.select("file_id", "feed_id", "path", F.col("file_name").alias("source_file"),
                          "byte_size", F.current_timestamp().alias("ingested_at"))
    lines = lines_of(chosen, file_lines).select(*RAW_SCHEMA.fieldNames())
    return lines.unionByName(chosen.withColumn("line_no", F.lit(0)), allowMissingColumns=True)


def write_raw(contents: DataFrame, raw_dir: str) -> None:
    """Add file contents to the zone.

    The lines under one name meet in one task, unless they are many: adaptive
    execution then splits them. Each data file is in the order of its files' lines.
    """
    (contents.hint("rebalance", "source_file").sortWithinPartitions("source_file", *_FILE, "line_no")
     .write.mode("append").partitionBy("source_file").parquet(raw_dir))


def _current(stored: DataFrame) -> DataFrame:
    """Those of the stored rows that belong to the copy ingested last of their file."""
    last = stored.where("line_no = 0").groupBy(*_FILE).agg(F.max("ingested_at").alias("ingested_at"))
    return stored.join(last, [*_FILE, "ingested_at"])


def read_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The lines of all files in the raw zone."""
    stored = spark.read.schema(RAW_SCHEMA).parquet(raw_dir)
    return _current(stored).where("line_no > 0").select(*RAW_SCHEMA.fieldNames())


def raw_inventory(raw: DataFrame) -> DataFrame:
    """What the raw zone holds: one row per file with its line count."""
    return (raw.groupBy("feed_id", "path", "source_file", "file_id", "byte_size")
            .agg(F.count(F.lit(1)).cast("int").alias("line_count"))
            .select("feed_id", "path", "source_file", "file_id", "line_count", "byte_size"))


def ingest_files(files: DataFrame, file_lines: DataFrame, raw_dir: str) -> None:
    """Copy the given deliveries (``feed_id, path, file_name, file_id,
    byte_size``) into the raw zone, each replacing the earlier copy of its file.
    """
    stored = read_if_written(files.sparkSession, raw_dir, RAW_SCHEMA)
    if stored is not None:
        files = files.join(_current(stored.where("line_no = 0")), [*_FILE, "file_id"], "left_anti")
    write_raw(file_contents(files, file_lines), raw_dir)


def ingest_landing(slot_files: DataFrame, file_lines: DataFrame, raw_dir: str) -> DataFrame:
    """Copy the landing zone's current files into the raw zone and report what
    it holds.

    Taking each path's latest delivery gives the same end state as copying the
    deliveries one by one in ``delivered_at`` order. A path whose latest
    delivery is empty ends with no copy.
    """
    ingest_files(landing_state(slot_files), file_lines, raw_dir)
    return raw_inventory(read_raw(slot_files.sparkSession, raw_dir))
