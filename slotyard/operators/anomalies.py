"""Station hours whose elevations depart from the station's usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotyard.operators.metrics import MEASURED, with_batch_hour

USUAL_WITHIN_METRES = 10


def usual_levels(counted: DataFrame, column: str = MEASURED) -> DataFrame:
    """``id, usual``: each station's lower median, from rows ``id, <column>, n``.

    The median comes from how often each value occurs. So a window holds a
    station's distinct values, however many rows it has.
    """
    values = counted.groupBy("id", column).agg(F.sum("n").alias("n"))
    station = Window.partitionBy("id")
    reached = F.sum("n").over(station.orderBy(column))
    return (values.select("id", column, reached.alias("reached"), F.sum("n").over(station).alias("total"))
            .where(2 * F.col("reached") >= F.col("total"))
            .groupBy("id").agg(F.min(column).alias("usual")))


def elevation_anomalies(rows: DataFrame, within: int = USUAL_WITHIN_METRES,
                        column: str = MEASURED) -> DataFrame:
    """Per station id and batch hour with an outlier: the usual elevation, rows with an
    elevation, outliers among them and the largest deviation.

    A row is an outlier if it is more than ``within`` from the station's lower
    median over all feeds and hours. Rows are counted by value first, so a
    station in every file is combined before anything is shuffled.
    """
    counted = (with_batch_hour(rows).where(F.col("id").isNotNull() & F.col(column).isNotNull())
               .groupBy("id", "batch_hour", column).agg(F.count(F.lit(1)).alias("n")))
    apart = F.abs(F.col(column).cast("bigint") - F.col("usual"))
    return (counted.join(usual_levels(counted, column), "id").withColumn("apart", apart)
            .groupBy("id", "batch_hour")
            .agg(F.first("usual").alias("usual_elevation"), F.sum("n").alias("rows"),
                 F.sum(F.when(F.col("apart") > within, F.col("n")).otherwise(0)).alias("outliers"),
                 F.max("apart").alias("deviation"))
            .where("outliers > 0"))
