"""Elevation metrics: lowest, highest and mean of the measured column.

All metrics ignore NULLs and count repeated rows each time; with no non-NULL
value they are NULL. Every grouped form aggregates partially on the map side,
so a hot group (one station or file holding a large share of the rows) is
combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotyard.functions.slots import batch_hour_of, slot_ts_of_name
from slotyard.functions.times import utc_timestamp

MEASURED = "elevation"


def min_max_columns(column: str = MEASURED) -> list[Column]:
    return [F.min(column).alias("min_elevation"), F.max(column).alias("max_elevation")]


def average_column(column: str = MEASURED) -> Column:
    return F.avg(column).alias("average_elevation")


def metric_columns(column: str = MEASURED) -> list[Column]:
    return [*min_max_columns(column), average_column(column)]


def min_max(rows: DataFrame, column: str = MEASURED) -> DataFrame:
    """One row: ``min_elevation, max_elevation``."""
    return rows.agg(*min_max_columns(column))


def average(rows: DataFrame, column: str = MEASURED) -> DataFrame:
    """One row: ``average_elevation``."""
    return rows.agg(average_column(column))


def elevation_metrics(rows: DataFrame, column: str = MEASURED) -> DataFrame:
    """One row with all three metrics, from a single pass over ``rows``."""
    return rows.agg(*metric_columns(column))


def metrics_by(rows: DataFrame, keys: list[str], column: str = MEASURED) -> DataFrame:
    """Per group: ``rows`` (all rows, NULLs included) and the three metrics."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *metric_columns(column))


def with_batch_hour(rows: DataFrame) -> DataFrame:
    """Rows of slot files only, with the slot's batch hour."""
    ts = slot_ts_of_name("source_file")
    return rows.withColumn("batch_hour", batch_hour_of(ts)).where(F.col("batch_hour").isNotNull())


def metrics_by_batch_hour(rows: DataFrame, column: str = MEASURED) -> DataFrame:
    return metrics_by(with_batch_hour(rows), ["feed_id", "batch_hour"], column)


def metrics_by_station_hour(rows: DataFrame, column: str = MEASURED) -> DataFrame:
    """Per station id and batch hour, over the rows of slot files with an id: row
    count and lowest, highest and mean ``column``. Feeds listing one station share its row."""
    return metrics_by(with_batch_hour(rows).where(F.col("id").isNotNull()), ["id", "batch_hour"], column)


def metrics_replay_by_hour(rows: DataFrame, start, end, column: str = MEASURED) -> DataFrame:
    """For every hour H in ``[start, end)``: the metrics an hourly run at the end
    of H would have reported, over all slot-file rows with a slot before H + 1h.

    Rows are first reduced to one partial aggregate per batch hour (count, sum,
    count of values, min, max). Hours before ``start`` fold into the first
    hour. The running totals then pass over at most one row per hour of the
    range, so the single ordered window is bounded by the range, not the data.
    """
    value = F.col(column)
    first = utc_timestamp(start)
    stop = utc_timestamp(end)
    hourly = (with_batch_hour(rows)
              .where(F.col("batch_hour") < stop)
              .withColumn("batch_hour", F.greatest(F.col("batch_hour"), first))
              .groupBy("batch_hour")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(value).alias("total"),
                   F.count(value).alias("n_values"), F.min(value).alias("low"),
                   F.max(value).alias("high")))
    hour = F.make_dt_interval(F.lit(0), F.lit(1))
    hours = (rows.sparkSession.range(1)
             .select(F.explode(F.sequence(first, stop - hour, hour)).alias("batch_hour")))
    upto = Window.orderBy("batch_hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_values = F.sum("n_values").over(upto)
    return (hours.join(hourly, "batch_hour", "left")
            .select("batch_hour",
                    F.coalesce(F.sum("n_rows").over(upto), F.lit(0)).cast("bigint").alias("rows"),
                    F.min("low").over(upto).alias("min_elevation"),
                    F.max("high").over(upto).alias("max_elevation"),
                    F.when(n_values > 0, F.sum("total").over(upto) / n_values)
                    .alias("average_elevation")))


def station_changes(rows: DataFrame, column: str = MEASURED) -> DataFrame:
    """Per feed and station, the slot files in which the station's ``column``
    differs from its value in the previous slot file of that feed where it
    appeared.

    Rows of slot files are first reduced to one per (feed, station, slot), with
    the lowest value when a file repeats a station, on the map side. The window
    then runs per (feed, station), so a partition holds at most one row per
    slot of the feed's calendar, however much data the station has. Rows
    without an id or a value are left out.
    """
    per_slot = (rows.where(F.col("id").isNotNull() & F.col(column).isNotNull())
                .withColumn("slot_ts", slot_ts_of_name("source_file"))
                .where(F.col("slot_ts").isNotNull())
                .groupBy("feed_id", "id", "slot_ts")
                .agg(F.min(column).alias("value")))
    order = Window.partitionBy("feed_id", "id").orderBy("slot_ts")
    return (per_slot
            .select("feed_id", "id", "slot_ts", "value",
                    F.lag("slot_ts").over(order).alias("previous_slot_ts"),
                    F.lag("value").over(order).alias("previous_value"))
            .where(F.col("previous_value") != F.col("value"))
            .select("feed_id", "id", "slot_ts", "previous_slot_ts",
                    F.col("previous_value").alias(f"previous_{column}"),
                    F.col("value").alias(column)))


def position_jitter(rows: DataFrame) -> DataFrame:
    """Per feed and station: in how many slot files it appears with a position,
    and how far its lon and lat range, to tell mobile stations from fixed ones.

    Two grouped aggregates, per slot file and then per station. The first key is
    nearly unique, so about one short row for each input row is shuffled, with
    the slot's time rather than the file's name; the second is combined first.
    """
    located = (rows.where(F.col("id").isNotNull() & F.col("lon").isNotNull()
                          & F.col("lat").isNotNull())
               .withColumn("slot_ts", slot_ts_of_name("source_file")).where("slot_ts IS NOT NULL"))
    per_file = (located.groupBy("feed_id", "id", "slot_ts")
                .agg(F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
                     F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat")))
    return (per_file.groupBy("feed_id", "id")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon"),
                 F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat"))
            .select("feed_id", "id", "files",
                    (F.col("max_lon") - F.col("min_lon")).alias("lon_range"),
                    (F.col("max_lat") - F.col("min_lat")).alias("lat_range")))


def station_registry(rows: DataFrame) -> DataFrame:
    """One row per station id: its latest name, address, position and
    elevation, from the current slot files.

    Latest means the slot file with the latest slot, then the larger feed id,
    then the last line of that file; ``rows`` must carry ``line_no``. The choice
    is one grouped ``max`` over a struct, combined on the map side, so a station
    present in every file is reduced per task before the shuffle.
    """
    fields = ("name", "address", "lon", "lat", "elevation")
    latest = F.max(F.struct("slot_ts", "feed_id", "line_no", "source_file", *fields))
    return (rows.where(F.col("id").isNotNull())
            .withColumn("slot_ts", slot_ts_of_name("source_file"))
            .where(F.col("slot_ts").isNotNull())
            .groupBy("id").agg(latest.alias("latest"))
            .select("id", *[F.col(f"latest.{c}").alias(c) for c in fields],
                    F.col("latest.feed_id").alias("feed_id"),
                    F.col("latest.source_file").alias("source_file"),
                    F.col("latest.slot_ts").alias("slot_ts")))
