"""Laws that tie the reports together, checked over whole tables."""

import pytest
from pyspark.sql import functions as F

from slotyard import entrypoints
from tests.support import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_headerless_scan_adds_one_row_per_file_with_a_first_line(spark, folder):
    path = data_dir(folder)
    scanned = entrypoints.csv_scan(spark, path).count()
    headerless = entrypoints.csv_scan_headerless(spark, path).count()
    counts = entrypoints.file_row_counts(spark, path).where(F.col("source_file").endswith(".csv"))
    lines = spark.read.parquet(f"{path}/file_lines.parquet")
    first_not_blank = (counts.join(lines.where("line_no = 1"), "file_id")
                       .where(~F.col("text").rlike(r"^[\x00-\x20]*$")).count())
    assert headerless == scanned + first_not_blank


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_row_counts_sum_to_the_scan(spark, folder):
    path = data_dir(folder)
    counts = entrypoints.file_row_counts(spark, path).where(F.col("source_file").endswith(".csv"))
    assert counts.agg(F.sum("rows")).collect()[0][0] == entrypoints.csv_scan(spark, path).count()
    by_file = {(r.feed_id, r.source_file): r.rows
               for r in entrypoints.metrics_by_source_file(spark, path).collect()}
    for r in counts.where("rows > 0").collect():
        assert by_file[(r.feed_id, r.source_file)] == r.rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_only_grows(spark, folder):
    rows = entrypoints.metrics_replay_by_hour(spark, data_dir(folder)).orderBy("batch_hour").collect()
    assert len(rows) == 72
    for before, after in zip(rows, rows[1:]):
        assert after.rows >= before.rows
        if before.min_elevation is not None:
            assert after.min_elevation <= before.min_elevation
            assert after.max_elevation >= before.max_elevation


@pytest.mark.parametrize("folder", FOLDERS)
def test_runs_and_reports_agree_with_missing_slots(spark, folder):
    path = data_dir(folder)
    missing = entrypoints.missing_slots(spark, path)
    runs = entrypoints.missing_slot_runs(spark, path)
    per_feed_missing = {r.feed_id: r["count"] for r in missing.groupBy("feed_id").count().collect()}
    per_feed_runs = {r.feed_id: r.s for r in runs.groupBy("feed_id").agg(F.sum("slots").alias("s")).collect()}
    assert per_feed_missing == per_feed_runs
    report = entrypoints.delivery_report_by_hour(spark, path)
    assert report.where("delivered + empty + absent != 6").count() == 0
    assert report.agg(F.sum(F.col("empty") + F.col("absent"))).collect()[0][0] == missing.count()
