"""Input tables, one Parquet dataset per table under a data folder.

``feeds``           one row per feed, with its landing and upstream folders
                    and the period in which it is expected to deliver.
``slot_files``      the file listing with history: one row per delivery of a
                    file to the landing or upstream zone.
``file_lines``      the lines of every delivered file.
``stream_records``  records read from the station record stream.
``publish_log``     attempts to send rows of delivered files to the stream.
``batch_requests``  manual requests to run the batch job for a feed and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("feeds", "slot_files", "file_lines", "stream_records", "publish_log",
          "batch_requests")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table; Parquet carries the schema, so nothing is inferred."""
    return spark.read.parquet(table_path(data_dir, name))
