"""Physical plans: no Python in the hot path, filters pushed to the scan, one scan per job."""

import contextlib
import io
import re

import pytest

from slotyard import entrypoints
from slotyard.operators.metrics import elevation_metrics
from slotyard.sources.csv_lines import csv_scan
from tests.support import data_dir

PLAN_ONLY = ["slot_keys", "missing_slots", "backfill_slots", "batch_completeness",
             "completeness_after_backfill", "late_deliveries", "redelivered_files",
             "unexpected_files", "missing_slot_runs", "feed_coverage", "delivery_delay_by_feed",
             "delivery_report_by_hour", "csv_scan", "csv_scan_headerless", "min_max", "average",
             "metrics_by_feed", "metrics_by_batch_hour", "metrics_by_source_file",
             "file_row_counts", "null_counts_by_file", "headerless_files", "duplicate_lines",
             "file_manifest", "json_encode", "typed_records", "input_gate", "preview",
             "stream_decode"]


def plan_text(df):
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLAN_ONLY)
def test_no_python_evaluation(spark, name):
    text = plan_text(getattr(entrypoints, name)(spark, data_dir("sf0.01")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", text)


def test_filters_reach_the_scan(spark):
    text = plan_text(entrypoints.headerless_files(spark, data_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[.*EqualTo\(line_no,1\)", text)
    assert re.search(r"PushedFilters: \[.*EqualTo\(zone,landing\)", text)


def test_metrics_read_only_the_columns_they_need(spark):
    path = data_dir("sf0.01")
    rows = csv_scan(spark.read.parquet(f"{path}/slot_files.parquet"),
                    spark.read.parquet(f"{path}/file_lines.parquet"))
    text = plan_text(elevation_metrics(rows))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert len(schemas) == 2
    line_cols = next(s for s in schemas if "text" in s)
    assert set(re.findall(r"(\w+):", line_cols)) == {"file_id", "line_no", "text"}
    assert re.search(r"PushedFilters: \[.*GreaterThan\(line_no,1\)", text)


def test_one_scan_of_the_lines_for_all_three_metrics(spark):
    path = data_dir("sf0.01")
    rows = csv_scan(spark.read.parquet(f"{path}/slot_files.parquet"),
                    spark.read.parquet(f"{path}/file_lines.parquet"))
    text = plan_text(elevation_metrics(rows))
    assert len(re.findall(r"Location: InMemoryFileIndex \[[^\]]*file_lines\.parquet", text)) == 1


def test_planner_broadcasts_a_small_file_list(spark):
    from slotyard.sources.listing import current_csv_files, lines_of

    path = data_dir("sf0.1")
    slot_files = spark.read.parquet(f"{path}/slot_files.parquet")
    file_lines = spark.read.parquet(f"{path}/file_lines.parquet")
    assert "BroadcastHashJoin" in plan_text(lines_of(current_csv_files(slot_files), file_lines))
