"""Station rows stored by where they lie on the map.

The map is cut into square sheets. Sheets are put in order along a Z-shaped curve, which
takes the bits of their column and row in turn, so sheets near each other are mostly near each
other in the archive too. Rows are written in that order. The Parquet files keep the
range of sheets in each block of rows, so reading one sheet or a few neighbours skips
nearly all others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotyard.operators.metrics import metric_columns

SHEETS_PER_DEGREE = 8
# Enough for 360 degrees.
CURVE_BITS = 12


def curve_place(sheet_x: Column, sheet_y: Column) -> Column:
    """A sheet's place on the curve; NULL for none."""
    x, y = sheet_x + 180 * SHEETS_PER_DEGREE, sheet_y + 90 * SHEETS_PER_DEGREE
    bits = []
    for bit in range(CURVE_BITS):
        bits += [F.shiftleft(F.shiftright(x, bit).bitwiseAND(1), 2 * bit),
                 F.shiftleft(F.shiftright(y, bit).bitwiseAND(1), 2 * bit + 1)]
    return reduce(Column.bitwiseOR, bits)


def with_sheets(rows: DataFrame) -> DataFrame:
    """``rows`` with ``sheet_x`` and ``sheet_y``, both NULL without a valid position."""
    on_map = F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)
    sheet = lambda degrees: F.when(on_map, F.floor(F.col(degrees) * SHEETS_PER_DEGREE).cast("int"))
    return rows.withColumn("sheet_x", sheet("lon")).withColumn("sheet_y", sheet("lat"))


def write_map_archive(rows: DataFrame, target: str, rows_per_file: int = 0) -> None:
    """Write all ``rows``, those on no sheet included, as gzip Parquet in the order of the curve.

    The range also covers the position and the file, so a sheet with very many rows, or one station
    with most of them, is shared out among tasks. ``rows_per_file`` limits the size of files.
    """
    order = ["place", "lon", "lat", "feed_id", "source_file"]
    placed = with_sheets(rows).withColumn("place", curve_place(F.col("sheet_x"), F.col("sheet_y")))
    (placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("place")
     .write.mode("overwrite").option("compression", "gzip").option("maxRecordsPerFile", rows_per_file)
     .parquet(target))


def read_map_archive(spark: SparkSession, target: str) -> DataFrame:
    """The archived rows; a filter on ``sheet_x`` and ``sheet_y`` skips other parts of the map."""
    return spark.read.parquet(target)


def sheet_report(archived: DataFrame) -> DataFrame:
    """Per map sheet with rows: their number, distinct stations and elevation metrics."""
    return (archived.where("sheet_x IS NOT NULL").groupBy("sheet_x", "sheet_y")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("stations"), *metric_columns()))
