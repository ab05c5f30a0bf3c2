"""File sinks: Parquet and JSON Lines, written by Spark's own writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from slotyard.schema import FILE_KEYS


def write_parquet(rows: DataFrame, target: str, compression: str = "gzip") -> None:
    """Replace everything under ``target`` with ``rows`` as Parquet."""
    rows.write.mode("overwrite").option("compression", compression).parquet(target)


def parquet_sink(rows: DataFrame, target: str, compression: str = "gzip") -> DataFrame:
    """Write ``rows`` to ``target``, replacing its content, and read them back."""
    write_parquet(rows, target, compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


# A delivered file's rows go to one task and one data file, unless the file has
# more lines than this; then its lines are cut into chunks of this many lines,
# each written by its own task. That bounds the work any one task gets from a
# very large file, without a sampling pass over the data.
LINES_PER_CHUNK = 1_000_000

# The column that carries a row's line number, when the rows have one.
LINE_COLUMN = "line_no"

# True in the one row of each converted file that stands for the file itself.
MARKER_COLUMN = "is_file_marker"

# With one folder and data file per delivered file, what each file costs decides the time.
# On local disks the usual file system also writes a checksum file beside each data file and
# starts processes to set its permissions. Parquet pages carry checksums of their own, which
# ``read_partitioned_parquet`` verifies, so the plain file system does. Other stores ignore this.
PLAIN_LOCAL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Spark lists folders in up to this many tasks; by default it starts one for each folder.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def line_chunk(lines_per_chunk: int = LINES_PER_CHUNK):
    """The chunk of a line; a line 0, which stands for the file, is in the first."""
    return F.floor(F.greatest(F.col(LINE_COLUMN) - F.lit(1), F.lit(0)) / F.lit(lines_per_chunk))


def sorted_partitioned(rows: DataFrame, partition_by: tuple[str, ...] = FILE_KEYS,
                       sort_by: tuple[str, ...] = ("id",),
                       lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Arrange rows so a partitioned write gives data files sorted by ``sort_by``.

    With a ``line_no`` column, rows are hash-partitioned on the partition
    columns plus the line chunk: each file's rows meet in one task (one chunk
    per task for very large files). Without one, they are range-partitioned on
    the partition columns and the sort key, which splits large files too but
    samples the input first. The local sort puts the partition columns first,
    the order the writer needs, so the writer adds no sort and the key order
    survives. ``line_no`` is dropped from the result.
    """
    order = [F.col(c).asc_nulls_first() for c in (*partition_by, *sort_by)]
    if LINE_COLUMN in rows.columns:
        spread = rows.repartition(*[F.col(c) for c in partition_by], line_chunk(lines_per_chunk))
    else:
        spread = rows.repartitionByRange(*order)
    return spread.sortWithinPartitions(*order).drop(LINE_COLUMN)


def write_partitioned_parquet(rows: DataFrame, target: str,
                              partition_by: tuple[str, ...] = FILE_KEYS,
                              sort_by: tuple[str, ...] = ("id",),
                              compression: str = "gzip",
                              replace: str = "dynamic",
                              lines_per_chunk: int = LINES_PER_CHUNK,
                              files: DataFrame | None = None) -> None:
    """Write sorted Parquet partitioned by ``partition_by``.

    ``replace='dynamic'`` replaces only the partitions that receive rows and
    keeps the others; ``'all'`` replaces the whole target.

    ``files`` lists the partitions that the rows stand for, with or without
    rows. Each gets a marker row, which ``read_partitioned_parquet`` leaves out,
    so the partition of a file without rows is replaced like any other.
    """
    if files is not None:
        markers = files.select(*partition_by).distinct().withColumn(MARKER_COLUMN, F.lit(True))
        if LINE_COLUMN in rows.columns:
            markers = markers.withColumn(LINE_COLUMN, F.lit(1))
        rows = rows.unionByName(markers, allowMissingColumns=True)
    arranged = sorted_partitioned(rows, partition_by, sort_by, lines_per_chunk)
    mode = "dynamic" if replace == "dynamic" else "static"
    (arranged.write.mode("overwrite").option("compression", compression).options(**PLAIN_LOCAL_FILES)
     .option("partitionOverwriteMode", mode).partitionBy(*partition_by).parquet(target))


def _listed(reader: DataFrameReader, spark: SparkSession, target: str) -> DataFrame:
    """The dataset at ``target``, its folders listed in at most four tasks for each core."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return reader.parquet(target)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_partitioned_parquet(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Read a partitioned dataset back with the given schema, columns in its
    order (``line_no`` left out: it is never written)."""
    kept = StructType([f for f in schema.fields if f.name != LINE_COLUMN])
    with_marker = StructType([*kept.fields, StructField(MARKER_COLUMN, BooleanType())])
    reader = spark.read.schema(with_marker).option("parquet.page.verify-checksum.enabled", "true")
    return (_listed(reader, spark, target).where(F.col(MARKER_COLUMN).isNull())
            .select(*kept.fieldNames()))


def json_sink(rows: DataFrame, folder: str) -> DataFrame:
    """Store rows as JSON Lines in a folder of their own and read them back.

    One object per row, NULL fields left out; the write fails rather than mix
    with files already in ``folder``.
    """
    rows.write.mode("errorifexists").json(folder)
    return rows.sparkSession.read.schema(rows.schema).json(folder)
