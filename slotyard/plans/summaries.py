"""Stored summaries of each feed and hour, and the metrics that they answer.

A summary holds counts, totals and extremes, and two sketches that can be merged: one
for the number of distinct stations, one for quantiles of the elevation. Any range of hours is
answered from summaries alone. The table is only appended to: an hour that got
further deliveries gets a new summary, and the one made from most deliveries counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotyard.functions.slots import batch_hour_of, slot_ts_of_name
from slotyard.functions.times import utc_timestamp
from slotyard.operators.metrics import MEASURED, metric_columns
from slotyard.plans.history import delivery_summaries
from slotyard.session import shared_dir
from slotyard.sources.csv_lines import parse_station_lines
from slotyard.sources.listing import landing_deliveries, latest_delivery, lines_of
from slotyard.sources.warehouse import append, append_new, read_warehouse_table

HOUR_KEY = ["feed_id", "batch_hour"]
# Sketch sizes: distinct counts are within 2 percent, ranks of quantiles within 1, almost always.
STATION_SKETCH_BITS = 14
ELEVATION_SKETCH_SIZE = 800
# An hour is first reported this long after it began.
REPORT_AFTER_HOURS = 2


def slot_deliveries(slot_files: DataFrame) -> DataFrame:
    """Landing deliveries of slot files, with the ``batch_hour`` of each."""
    return (landing_deliveries(slot_files)
            .withColumn("batch_hour", batch_hour_of(slot_ts_of_name("file_name"))).where("batch_hour IS NOT NULL"))


def refresh_summaries(slot_files: DataFrame, file_lines: DataFrame, warehouse: str, table: str = "hour_summaries",
                      column: str = MEASURED) -> DataFrame:
    """Bring the table of summaries up to date and return the summaries that count.

    Only hours with deliveries that their summary lacks are read again.
    """
    spark = slot_files.sparkSession
    shared_dir(spark)
    deliveries = slot_deliveries(slot_files)
    hours = deliveries.groupBy(*HOUR_KEY).agg(F.count(F.lit(1)).alias("deliveries"))
    stored = read_warehouse_table(spark, warehouse, table)
    if stored is not None:
        hours = hours.join(stored.select(*HOUR_KEY, "deliveries"), [*HOUR_KEY, "deliveries"], "left_anti")
    hours = hours.checkpoint(eager=True)
    if not hours.isEmpty():
        current = latest_delivery(deliveries.join(hours, HOUR_KEY, "left_semi"), ("feed_id", "batch_hour", "path"))
        rows = parse_station_lines(lines_of(current.select(*HOUR_KEY, "file_id"), file_lines), keep=tuple(HOUR_KEY))
        value = F.col(column)
        summaries = rows.groupBy(*HOUR_KEY).agg(
            F.count(F.lit(1)).alias("rows"), F.count(value).alias("n_values"), F.sum(value).alias("total"),
            F.min(value).alias("low"), F.max(value).alias("high"),
            F.hll_sketch_agg("id", STATION_SKETCH_BITS).alias("stations"),
            F.kll_sketch_agg_bigint(value.cast("bigint"), ELEVATION_SKETCH_SIZE).alias("elevations"))
        append(hours.join(summaries, HOUR_KEY, "left"), warehouse, table)
    return latest_summaries(read_warehouse_table(spark, warehouse, table))


def latest_summaries(stored: DataFrame) -> DataFrame:
    """Of each feed and hour, the summary made from most deliveries."""
    others = [c for c in stored.columns if c not in HOUR_KEY]
    return (stored.groupBy(*HOUR_KEY).agg(F.max_by(F.struct(*others), "deliveries").alias("latest"))
            .select(*HOUR_KEY, "latest.*"))


def metrics_last_hours(summaries: DataFrame, start, end, hours: int = 24) -> DataFrame:
    """Per hour in ``[start, end)`` the metrics of the ``hours`` up to and including it, all feeds together.

    ``rows``, the lowest, highest and mean elevation are exact; ``stations`` and
    ``median_elevation`` come from sketches. Hours without any row in reach are absent.
    """
    totals = [F.sum("rows").alias("rows"), F.sum("n_values").alias("n_values"), F.sum("total").alias("total"),
              F.min("low").alias("low"), F.max("high").alias("high"), F.hll_union_agg("stations").alias("stations"),
              F.kll_merge_agg_bigint("elevations").alias("elevations")]
    # Feeds are merged first, so each hour is copied into its ranges once.
    by_hour = summaries.where("rows > 0").groupBy("batch_hour").agg(*totals)
    hour = F.make_dt_interval(F.lit(0), F.lit(1))
    reach = F.sequence(F.col("batch_hour"), F.col("batch_hour") + F.make_dt_interval(F.lit(0), F.lit(hours - 1)), hour)
    some = F.col("n_values") > 0
    return (by_hour.withColumn("last_hour", F.explode(reach))
            .where((F.col("last_hour") >= utc_timestamp(start)) & (F.col("last_hour") < utc_timestamp(end)))
            .groupBy("last_hour").agg(*totals)
            .select("last_hour", "rows", F.hll_sketch_estimate("stations").alias("stations"),
                    F.col("low").alias("min_elevation"), F.col("high").alias("max_elevation"),
                    F.when(some, F.col("total") / F.col("n_values")).alias("average_elevation"),
                    F.when(some, F.kll_sketch_get_quantile_bigint("elevations", F.lit(0.5))).cast("int")
                    .alias("median_elevation")))


def metrics_corrections(slot_files: DataFrame, file_lines: DataFrame, warehouse: str,
                        table: str = "hourly_metrics") -> DataFrame:
    """Report every feed and hour, append corrections of reports that turned out wrong, and return these.

    An hour is first reported ``REPORT_AFTER_HOURS`` after it began, from the files there by
    then. If later deliveries changed its row count or elevations, the final values are appended
    beside the first report. Each row is keyed by when it was due, so a second run on the
    same deliveries appends nothing.
    """
    spark = slot_files.sparkSession
    shared_dir(spark)
    deliveries = slot_deliveries(slot_files).withColumn(
        "report_at", F.col("batch_hour") + F.make_dt_interval(F.lit(0), F.lit(REPORT_AFTER_HOURS)))
    summaries = delivery_summaries(deliveries, file_lines).checkpoint(eager=True)
    due = deliveries.groupBy(*HOUR_KEY, "report_at").agg(F.max("delivered_at").alias("corrected_at"))

    def values(seen: DataFrame) -> DataFrame:
        files = latest_delivery(seen, (*HOUR_KEY, "path")).join(summaries, "file_id")
        return files.groupBy(*HOUR_KEY).agg(
            F.sum("rows").alias("rows"), F.min("low").alias("min_elevation"), F.max("high").alias("max_elevation"),
            (F.sum("total") / F.nullif(F.sum("n_values"), F.lit(0))).alias("average_elevation"))

    measures = ("rows", *(f"{name}_elevation" for name in ("min", "max", "average")))
    counted = [F.coalesce("rows", F.lit(0)).alias("rows"), *measures[1:]]
    first = due.join(values(deliveries.where("delivered_at <= report_at")), HOUR_KEY, "left").select(
        *HOUR_KEY, F.col("report_at").alias("reported_at"), F.lit(False).alias("corrected"), *counted)
    final = due.join(values(deliveries), HOUR_KEY, "left").select(
        *HOUR_KEY, F.col("corrected_at").alias("reported_at"), F.lit(True).alias("corrected"), *counted)
    first = first.checkpoint(eager=True)
    same = F.lit(True)
    for name in measures:
        same = same & F.col(f"f.{name}").eqNullSafe(F.col(f"r.{name}"))
    wrong = final.alias("f").join(first.alias("r"), HOUR_KEY).where(~same).select(
        *HOUR_KEY, *[F.col(f"f.{c}") for c in final.columns if c not in HOUR_KEY])
    append_new(first.unionByName(wrong), warehouse, table, [*HOUR_KEY, "reported_at", "corrected"])
    reports = read_warehouse_table(spark, warehouse, table)
    # Of several corrections the last one holds.
    last = F.max_by(F.struct("reported_at", *measures), "reported_at").alias("f")
    corrected = reports.where("corrected").groupBy(*HOUR_KEY).agg(last)
    reported = reports.where("NOT corrected").select(*HOUR_KEY, F.struct(*measures).alias("r"))
    return reported.join(corrected, HOUR_KEY).select(
        *HOUR_KEY, *[F.col(f"{side}.{name}").alias(f"{word}_{name}") for name in measures
                     for side, word in (("r", "reported"), ("f", "final"))],
        F.col("f.reported_at").alias("corrected_at"))
