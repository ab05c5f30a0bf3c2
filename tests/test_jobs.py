"""Jobs that write: sinks, the warehouse, conversion, ingest and batch ETL."""

import glob
import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from slotyard.operators import metrics
from slotyard.operators.metrics import elevation_metrics
from slotyard.sources import raw_zone, sinks, warehouse
from slotyard.sources.csv_lines import csv_scan, parse_station_lines
from tests.builders import (FILE_LINES_DDL, SLOT_FILES_DDL, Deliveries,
                            station_lines, utc)
from tests.support import assert_same_bag, data_dir

T0 = utc("2030-03-12T09:00:00")


def real_tables(spark, folder="sf0.01"):
    path = data_dir(folder)
    return (spark.read.parquet(f"{path}/slot_files.parquet"),
            spark.read.parquet(f"{path}/file_lines.parquet"))


def test_metrics_are_null_without_values(spark):
    rows = spark.createDataFrame([(1, "a", None)], "feed_id BIGINT, source_file STRING, elevation INT")
    assert tuple(elevation_metrics(rows).collect()[0]) == (None, None, None)
    assert tuple(elevation_metrics(rows.where("false")).collect()[0]) == (None, None, None)


def test_parquet_sink_replaces_the_target_with_gzip(spark, tmp_path):
    rows = csv_scan(*real_tables(spark))
    target = str(tmp_path / "out")
    sinks.parquet_sink(rows, target)
    smaller = rows.where(F.col("id") % 7 == 0)
    back = sinks.parquet_sink(smaller, target)
    assert_same_bag(back.collect(), smaller.collect(), "second write")
    for path in glob.glob(f"{target}/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        if meta.num_row_groups:
            assert meta.row_group(0).column(0).compression == "GZIP"


def _data_files(target):
    return [p for p in glob.glob(f"{target}/feed_id=*/source_file=*/*.parquet")]


def test_sorted_partitioned_layout(spark, tmp_path):
    rows = csv_scan(*real_tables(spark))
    target = str(tmp_path / "sorted")
    sinks.write_partitioned_parquet(rows, target, replace="all")
    back = sinks.read_partitioned_parquet(spark, target, rows.schema)
    assert_same_bag(back.collect(), rows.collect(), "round trip")
    folders = {os.path.dirname(p) for p in _data_files(target)}
    assert len(folders) == rows.select("feed_id", "source_file").distinct().count()
    for path in _data_files(target):
        table = pq.read_table(path)
        ids = table.column("id").to_pylist()
        nulls = sum(v is None for v in ids)
        assert all(v is None for v in ids[:nulls])
        assert ids[nulls:] == sorted(ids[nulls:])
        assert pq.ParquetFile(path).metadata.row_group(0).column(0).compression == "GZIP"


def test_large_files_are_split_into_sorted_chunks(spark, tmp_path):
    d = Deliveries()
    # Made-up rows, one of them without an id.
    d.add_slot(1, T0, station_lines(*range(230), first_id=30000500)
               + ["30000001,a,b,1,2,3", ",no,id,1,2,3"])
    d.add_slot(1, T0 + timedelta(minutes=10), station_lines(1, 2))
    rows = csv_scan(*d.frames(spark), with_line_no=True)
    target = str(tmp_path / "chunks")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_partitioned_parquet(rows, target, replace="all", lines_per_chunk=50)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    back = sinks.read_partitioned_parquet(spark, target, rows.schema)
    assert_same_bag(back.collect(), csv_scan(*d.frames(spark)).collect(), "chunks")
    big = glob.glob(f"{target}/feed_id=1/source_file=stations.203003120900.csv/*.parquet")
    assert 1 < len(big) <= 5
    for path in big:
        ids = pq.read_table(path).column("id").to_pylist()
        nulls = sum(v is None for v in ids)
        assert all(v is None for v in ids[:nulls]) and ids[nulls:] == sorted(ids[nulls:])
    assert len(glob.glob(f"{target}/feed_id=1/source_file=stations.203003120910.csv/*.parquet")) == 1


def _forty_converted_files(spark, target):
    d = Deliveries()
    for n in range(40):
        d.add_slot(1, T0 + timedelta(minutes=10 * n), station_lines(n))
    rows = csv_scan(*d.frames(spark), with_line_no=True)
    sinks.write_partitioned_parquet(rows, target)
    return rows


def test_a_converted_file_is_one_file_on_disk(spark, tmp_path):
    target = str(tmp_path / "parquet")
    _forty_converted_files(spark, target)
    folders = glob.glob(f"{target}/feed_id=1/source_file=*")
    assert len(folders) == 40 and all(len(os.listdir(folder)) == 1 for folder in folders)


def test_folders_of_converted_files_are_listed_in_few_tasks(spark, tmp_path):
    target = str(tmp_path / "parquet")
    rows = _forty_converted_files(spark, target)
    context = spark.sparkContext
    context.setJobGroup(target, "listing")
    try:
        back = sinks.read_partitioned_parquet(spark, target, rows.schema)
        status = context.statusTracker()
        stages = [s for job in status.getJobIdsForGroup(target) for s in status.getJobInfo(job).stageIds]
        tasks = [status.getStageInfo(stage).numTasks for stage in stages]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert tasks and max(tasks) <= 4 * context.defaultParallelism
    assert_same_bag(back.collect(), rows.drop("line_no").collect(), "round trip")


def test_a_damaged_converted_file_is_noticed(spark, tmp_path):
    d = Deliveries()
    d.add_slot(1, T0, station_lines(*range(50)))
    rows = csv_scan(*d.frames(spark), with_line_no=True)
    target = str(tmp_path / "parquet")
    sinks.write_partitioned_parquet(rows, target)
    (path,) = _data_files(target)
    column = pq.ParquetFile(path).metadata.row_group(0).column(0)
    start = column.dictionary_page_offset or column.data_page_offset
    with open(path, "r+b") as file:  # Damage made up for the test: one byte of the last page of ids.
        file.seek(start + column.total_compressed_size - 12)
        byte = file.read(1)[0]
        file.seek(-1, os.SEEK_CUR)
        file.write(bytes([byte ^ 0xFF]))
    with pytest.raises(Exception, match="(?i)crc|checksum|corrupt"):
        sinks.read_partitioned_parquet(spark, target, rows.schema).collect()


def test_json_sink_round_trip_in_its_own_folder(spark, tmp_path):
    rows = spark.createDataFrame(
        [(1, "f.csv", 1, 'Calle "Mayor", 3', "Plaza  O’ ", None, 40.5, 7),
         (1, "f.csv", 1, 'Calle "Mayor", 3', "Plaza  O’ ", None, 40.5, 7),
         (2, "g.csv", None, None, "áé \\ /", -3.5, None, None)],
        "feed_id BIGINT, source_file STRING, id INT, name STRING, address STRING, lon DOUBLE, "
        "lat DOUBLE, elevation INT")
    folder = str(tmp_path / "json")
    back = sinks.json_sink(rows, folder)
    assert_same_bag(back.collect(), rows.collect(), "json")
    with pytest.raises(AnalysisException):
        sinks.json_sink(rows, folder)


def test_warehouse_append_skips_known_batches(spark, tmp_path):
    runs = spark.createDataFrame(
        [(1, T0, 3, T0 + timedelta(hours=2)), (1, T0, 1, T0 + timedelta(hours=1)),
         (2, T0, 2, T0 + timedelta(hours=1))],
        "feed_id BIGINT, batch_hour TIMESTAMP, request_id BIGINT, requested_at TIMESTAMP")
    store = str(tmp_path / "wh")
    once = warehouse.append_runs(runs, store, "runs", ["feed_id", "batch_hour"],
                                 ["requested_at", "request_id"]).collect()
    twice = warehouse.append_runs(runs, store, "runs", ["feed_id", "batch_hour"],
                                  ["requested_at", "request_id"]).collect()
    assert sorted((r.feed_id, r.request_id) for r in once) == [(1, 1), (2, 2)]
    assert sorted(map(tuple, twice)) == sorted(map(tuple, once))


def test_ingest_twice_changes_nothing_and_keeps_rows(spark, tmp_path):
    slot_files, file_lines = real_tables(spark)
    raw = str(tmp_path / "raw")
    first = raw_zone.ingest_landing(slot_files, file_lines, raw).collect()
    second = raw_zone.ingest_landing(slot_files, file_lines, raw).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    copy = raw_zone.read_raw(spark, raw).where(F.col("source_file").endswith(".csv"))
    from_copy = parse_station_lines(copy, keep=("feed_id", "source_file"))
    assert_same_bag(from_copy.collect(), csv_scan(slot_files, file_lines).collect(), "raw copy")


def test_quarantine_and_clean_rows_cover_every_scanned_row(spark, tmp_path):
    from slotyard.operators import quality

    slot_files, file_lines = real_tables(spark)
    target = str(tmp_path / "lines")
    quality.write_line_outcomes(slot_files, file_lines, target)
    clean, bad = quality.read_line_outcomes(spark, target)
    scanned = csv_scan(slot_files, file_lines)
    assert clean.count() + bad.count() == scanned.count()
    assert clean.where("id IS NULL OR lon IS NULL OR lat IS NULL OR elevation IS NULL").count() == 0
    # A line with fewer than six fields has no elevation, so clean means all four numbers set.
    complete = scanned.where("id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL "
                             "AND elevation IS NOT NULL")
    assert_same_bag(clean.collect(), complete.collect(), "clean")


def test_ingest_in_delivery_order_equals_ingesting_the_final_state(spark, tmp_path):
    d = Deliveries()
    d.add_slot(1, T0, station_lines(5, 1), delay_minutes=12)
    d.add_slot(1, T0 + timedelta(minutes=10), station_lines(7), delay_minutes=12)
    d.add_slot(1, T0, station_lines(9), delay_minutes=90)                    # replaced
    d.add_slot(1, T0 + timedelta(minutes=10), None, delay_minutes=95)        # now zero-byte
    d.add(1, "README.txt", ["made-up notes"], T0)
    slot_files, file_lines = d.frames(spark)
    steps = str(tmp_path / "steps")
    order = sorted((r.delivered_at, r.file_id) for r in slot_files.collect())
    for _, file_id in order:
        raw_zone.ingest_files(slot_files.where(F.col("file_id") == file_id), file_lines, steps)
    once = raw_zone.ingest_landing(slot_files, file_lines, str(tmp_path / "once")).collect()
    stepwise = raw_zone.raw_inventory(raw_zone.read_raw(spark, steps)).collect()
    assert sorted(map(tuple, stepwise)) == sorted(map(tuple, once))
    assert sorted(r.source_file for r in once) == ["README.txt", "stations.203003120900.csv"]


def _expected_objects(rows, quoted=()):
    out = []
    for r in rows:
        obj = {}
        for key in ("id", "name", "address", "lon", "lat", "elevation"):
            value = r[key]
            if value is not None:
                obj[key] = f'"{value}"' if key in quoted else value
        out.append(obj)
    return out


def _as_keys(objects):
    import json
    return sorted(json.dumps(o, sort_keys=True, ensure_ascii=False) for o in objects)


def test_stream_publish_matches_the_scan_rows(spark):
    import json
    from slotyard import entrypoints

    folder = data_dir("sf0.01")
    published = entrypoints.stream_publish(spark, folder).collect()
    slot_files, file_lines = real_tables(spark)
    rows = csv_scan(slot_files, file_lines).where("id IS NOT NULL").collect()
    assert sorted(r.partition_key for r in published) == sorted(str(r.id) for r in rows)
    assert _as_keys(json.loads(r.data) for r in published) == _as_keys(_expected_objects(rows))


def test_catalog_table_appends_once_per_key(spark, tmp_path):
    rows = spark.createDataFrame([(1, T0, 10), (2, T0, 20)],
                                 "feed_id BIGINT, batch_hour TIMESTAMP, min_elevation INT")
    name = f"min_max_{os.getpid()}"
    location = str(tmp_path / "catalog_table")
    warehouse.append_new_to_catalog(rows, name, ["feed_id", "batch_hour"], location)
    warehouse.append_new_to_catalog(rows, name, ["feed_id", "batch_hour"], location)
    more = spark.createDataFrame([(3, T0, 30)], rows.schema)
    warehouse.append_new_to_catalog(more, name, ["feed_id", "batch_hour"], location)
    assert sorted(r.feed_id for r in spark.table(name).collect()) == [1, 2, 3]
    spark.sql(f"DROP TABLE {name}")


def test_files_of_equal_name_stay_apart_in_the_raw_zone(spark, tmp_path):
    first, second = "landing/f1/a/stations.203003120900.csv", "landing/f1/b/stations.203003120900.csv"
    name, at = "stations.203003120900.csv", utc("2030-03-12 09:12:00")
    slot_files = spark.createDataFrame([(1, 1, "landing", first, name, 10, at),
                                        (2, 1, "landing", second, name, 10, at),
                                        (3, 1, "landing", first, name, 0, at)], SLOT_FILES_DDL)
    lines = spark.createDataFrame([(1, 1, "one"), (2, 1, "two")], FILE_LINES_DDL)
    raw = str(tmp_path / "raw")
    raw_zone.ingest_files(slot_files.where("file_id < 3"), lines, raw)
    assert {r.text for r in raw_zone.read_raw(spark, raw).collect()} == {"one", "two"}
    # The first file is delivered again without a byte.
    raw_zone.ingest_files(slot_files.where("file_id = 3"), lines, raw)
    assert {r.text for r in raw_zone.read_raw(spark, raw).collect()} == {"two"}


def test_feeds_share_the_folder_of_a_file_name_in_the_raw_zone(spark, tmp_path):
    d = Deliveries()
    for feed in range(1, 21):
        d.add_slot(feed, T0, station_lines(feed))
    raw = str(tmp_path / "raw")
    raw_zone.ingest_landing(*d.frames(spark), raw)
    written = glob.glob(f"{raw}/**/*.parquet", recursive=True)
    assert len(written) < 20 and {os.path.dirname(p) for p in written} == {f"{raw}/source_file=stations.203003120900.csv"}
    # One feed delivers its file again; the other files stay as they are.
    d.add_slot(7, T0, station_lines(70, 71), delay_minutes=90)
    held = raw_zone.ingest_landing(*d.frames(spark), raw).collect()
    assert {r.feed_id: r.line_count for r in held} == {feed: 3 if feed == 7 else 2 for feed in range(1, 21)}
    assert set(written) < set(glob.glob(f"{raw}/**/*.parquet", recursive=True))
    added = spark.read.parquet(*set(glob.glob(f"{raw}/**/*.parquet", recursive=True)) - set(written))
    assert {(r.feed_id, r.line_no) for r in added.collect()} == {(7, 0), (7, 1), (7, 2), (7, 3)}


def test_station_hours_join_the_rows_of_all_feeds(spark):
    d = Deliveries()
    for feed, elevation in ((1, 10), (2, 30)):
        d.add_slot(feed, utc("2030-03-12 09:10:00"), station_lines(elevation))
    d.add_slot(1, utc("2030-03-12 10:00:00"), station_lines(50))
    d.add(1, "other.csv", station_lines(70), utc("2030-03-12 10:30:00"))
    rows = metrics.metrics_by_station_hour(csv_scan(*d.frames(spark))).orderBy("batch_hour").collect()
    assert [tuple(r)[2:] for r in rows] == [(2, 10, 30, 20.0), (1, 50, 50, 50.0)]
