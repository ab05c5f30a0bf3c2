"""The history that metrics runs leave in the warehouse, one run per batch request.

A run sees the files of its moment: of each path, the latest delivery by then. So a
delivery is visible from its arrival until the next one of its path, which is a
stretch of the feed's runs. Comparing every run with every delivery would grow with
their product. Instead each stretch is cut into blocks of runs whose sizes are
powers of two, deliveries are summed up per block, and each run adds up the blocks
it lies in, of which there is one per size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotyard.functions.slots import hour_of_request
from slotyard.operators.metrics import MEASURED
from slotyard.session import shared_dir
from slotyard.sources.csv_lines import parse_station_lines
from slotyard.sources.listing import landing_deliveries, lines_of
from slotyard.sources.warehouse import append_new, first_per_key, read_warehouse_table

BATCH_KEY = ["feed_id", "batch_hour"]
RUN_COLUMNS = [*BATCH_KEY, "request_id", "requested_at"]
# No feed has more runs than the largest block.
LARGEST_BLOCK = 1 << 31


def delivery_summaries(deliveries: DataFrame, file_lines: DataFrame, column: str = MEASURED) -> DataFrame:
    """Per delivery with rows: ``file_id`` and its row count, values, total, low and high."""
    lines = lines_of(deliveries.select("file_id"), file_lines)
    value = F.col(column)
    return (parse_station_lines(lines, keep=("file_id",)).groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(value).alias("n_values"),
                 F.sum(value).alias("total"), F.min(value).alias("low"), F.max(value).alias("high")))


def visible_runs(deliveries: DataFrame, runs: DataFrame) -> DataFrame:
    """Per delivery the runs that see it: ``file_id, feed_id, first_run`` and ``end_run`` (exclusive).

    ``runs`` has ``feed_id, requested_at, run``, numbered from 0 within each feed in that order.
    """
    path = Window.partitionBy("feed_id", "path").orderBy("delivered_at", "file_id")
    spans = deliveries.select("feed_id", "file_id", "delivered_at",
                              F.lead("delivered_at").over(path).alias("replaced_at"))
    ends = F.array(F.struct(F.lit("first_run").alias("end"), F.col("delivered_at").alias("at")),
                   F.struct(F.lit("end_run").alias("end"), F.col("replaced_at").alias("at")))
    moments = spans.select("feed_id", "file_id", F.inline(ends)).where("at IS NOT NULL")
    # At the same moment deliveries come first, so the runs before a delivery are earlier ones.
    ordered = Window.partitionBy("feed_id").orderBy("at", F.col("end").isNull())
    earlier = F.count("run").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (moments.unionByName(runs.select("feed_id", F.col("requested_at").alias("at"), "run"),
                                  allowMissingColumns=True)
              .withColumn("earlier", earlier).where("end IS NOT NULL"))
    of_end = lambda end: F.max(F.when(F.col("end") == end, F.col("earlier")))
    # A delivery that no other replaced is seen by all later runs.
    last = runs.groupBy("feed_id").agg(F.count(F.lit(1)).alias("all_runs"))
    return (placed.groupBy("feed_id", "file_id")
            .agg(of_end("first_run").alias("first_run"), of_end("end_run").alias("end_run"))
            .join(last, "feed_id")
            .select("feed_id", "file_id", "first_run", F.coalesce("end_run", "all_runs").alias("end_run"))
            .where("first_run < end_run"))


def _block_sizes() -> Column:
    sizes = [1]
    while sizes[-1] < LARGEST_BLOCK:
        sizes.append(2 * sizes[-1])
    return F.array(*[F.lit(size).cast("bigint") for size in sizes])


def _blocks(first: Column, end: Column) -> Column:
    """The fewest blocks (``size``, ``block``) that together cover the runs from ``first`` to before ``end``."""
    def of_size(size: Column) -> Column:
        low, high = F.ceil(first / size), F.floor(end / size)
        block = lambda number: F.struct(size.alias("size"), number.alias("block"))
        # An odd low block has no whole block above it; neither has an even one that comes last.
        return F.array(F.when((low < high) & (low % 2 == 1), block(low)),
                       F.when((low < high) & (high % 2 == 1), block(high - 1)))
    return F.array_distinct(F.array_compact(F.flatten(F.transform(_block_sizes(), of_size))))


def metrics_at_runs(runs: DataFrame, deliveries: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per run (``RUN_COLUMNS``) the rows and elevation metrics over all files it sees."""
    order = Window.partitionBy("feed_id").orderBy("requested_at", "request_id")
    runs = runs.withColumn("run", (F.row_number().over(order) - 1).cast("bigint"))
    totals = [F.sum("rows").alias("rows"), F.sum("n_values").alias("n_values"), F.sum("total").alias("total"),
              F.min("low").alias("low"), F.max("high").alias("high")]
    blocks = (visible_runs(deliveries, runs).join(summaries, "file_id")
              .select("*", F.inline(_blocks(F.col("first_run"), F.col("end_run"))))
              .groupBy("feed_id", "size", "block").agg(*totals))
    own = F.transform(_block_sizes(), lambda size: F.struct(
        size.alias("size"), F.floor(F.col("run") / size).alias("block")))
    seen = (runs.select("feed_id", "run", F.inline(own)).join(blocks, ["feed_id", "size", "block"])
            .groupBy("feed_id", "run").agg(*totals))
    return (runs.join(seen, ["feed_id", "run"], "left")
            .select(*RUN_COLUMNS, F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.col("low").alias("min_elevation"), F.col("high").alias("max_elevation"),
                    F.when(F.col("n_values") > 0, F.col("total") / F.col("n_values")).alias("average_elevation")))


def metrics_run_history(requests: DataFrame, slot_files: DataFrame, file_lines: DataFrame, warehouse: str,
                        min_max_table: str = "min_max", avg_table: str = "average") -> DataFrame:
    """Run the metrics job once per batch request and return all that the two tables hold.

    Each run covers its feed's landing '.csv' files as they were at ``requested_at``. A
    request without a valid date and hour does not run, and one that finds no file
    fails; neither appends. Of the others, the first of each feed and hour appends a
    row to both tables, unless they hold that batch already. So running the same
    requests again adds nothing.
    """
    spark = requests.sparkSession
    shared_dir(spark)
    deliveries = landing_deliveries(slot_files).where(F.col("file_name").endswith(".csv"))
    first_file = deliveries.groupBy("feed_id").agg(F.min("delivered_at").alias("first_file_at"))
    able = (requests.select("feed_id", hour_of_request("batch_date", "batch_hour").alias("batch_hour"),
                            "request_id", "requested_at")
            .where("batch_hour IS NOT NULL").join(first_file, "feed_id")
            .where("first_file_at <= requested_at").drop("first_file_at"))
    runs = first_per_key(able, BATCH_KEY, ["requested_at", "request_id"])
    # The table of means is written last, so a batch that it holds is in both.
    done = read_warehouse_table(spark, warehouse, avg_table)
    if done is not None:
        runs = runs.join(done.select(*BATCH_KEY), BATCH_KEY, "left_anti")
    runs = runs.checkpoint(eager=True)
    # Feeds without a run need not be read.
    needed = deliveries.join(runs.select("feed_id").distinct(), "feed_id", "left_semi")
    metrics = metrics_at_runs(runs, needed, delivery_summaries(needed, file_lines)).checkpoint(eager=True)
    append_new(metrics.select(*RUN_COLUMNS, "rows", "min_elevation", "max_elevation"), warehouse,
               min_max_table, BATCH_KEY)
    append_new(metrics.select(*RUN_COLUMNS, "average_elevation"), warehouse, avg_table, BATCH_KEY)
    means = read_warehouse_table(spark, warehouse, avg_table).select(*BATCH_KEY, "average_elevation")
    return read_warehouse_table(spark, warehouse, min_max_table).join(means, BATCH_KEY).select(*metrics.columns)
