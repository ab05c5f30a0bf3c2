"""The file-based scan gives the same rows as the line-based one."""

import os

import duckdb

from slotyard.sources.csv_files import read_station_file_stream, read_station_files
from slotyard.sources.csv_lines import csv_scan
from slotyard.streaming import publish
from tests.support import assert_same_bag, data_dir


def write_landing_files(folder_in, target):
    """Write each feed's current '.csv' files as real files; returns their count."""
    con = duckdb.connect()
    files = con.execute(f"""
        SELECT feed_id, file_name, file_id FROM (
            SELECT *, row_number() OVER (PARTITION BY feed_id, path
                                         ORDER BY delivered_at DESC, file_id DESC) rn
            FROM '{folder_in}/slot_files.parquet' WHERE zone = 'landing')
        WHERE rn = 1 AND file_name LIKE '%.csv'""").fetchall()
    lines = con.execute(f"SELECT file_id, line_no, text FROM '{folder_in}/file_lines.parquet' "
                        "ORDER BY file_id, line_no").fetchall()
    by_file = {}
    for file_id, _, text in lines:
        by_file.setdefault(file_id, []).append(text)
    for feed_id, name, file_id in files:
        os.makedirs(f"{target}/feed={feed_id}", exist_ok=True)
        with open(f"{target}/feed={feed_id}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in by_file.get(file_id, [])))
    return len(files)


def test_file_scan_equals_line_scan(spark, tmp_path):
    folder = data_dir("sf0.01")
    target = str(tmp_path / "landing")
    write_landing_files(folder, target)
    rows = read_station_files(spark, f"{target}/*/*.csv")
    expected = csv_scan(spark.read.parquet(f"{folder}/slot_files.parquet"),
                        spark.read.parquet(f"{folder}/file_lines.parquet"))
    assert_same_bag(rows.drop("path").collect(),
                    expected.drop("feed_id").collect(), "file scan")


def test_publishing_from_a_folder_of_files(spark, tmp_path):
    folder = data_dir("sf0.001")
    landing = str(tmp_path / "landing")
    count = write_landing_files(folder, landing)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    stream = read_station_file_stream(spark, f"{landing}/feed=1")
    publish.publish_rows_stream(stream, sink, ckpt).awaitTermination()
    published = publish.read_published(spark, sink)
    expected = read_station_files(spark, f"{landing}/feed=1/*.csv").where("id IS NOT NULL")
    assert count > 0 and published.count() == expected.count()
    again = read_station_file_stream(spark, f"{landing}/feed=1")
    publish.publish_rows_stream(again, sink, ckpt).awaitTermination()
    assert publish.read_published(spark, sink).count() == expected.count()


def test_header_is_the_first_line_that_is_not_blank(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up files: one ordinary, one starting with a blank line.
    (folder / "a.csv").write_text("id,name,address,lon,lat,elevation\n1,a,b,1,2,3\n")
    (folder / "b.csv").write_text("\nid,name,address,lon,lat,elevation\n2,c,d,1,2,4\n")
    rows = read_station_files(spark, str(folder)).collect()
    assert sorted((r.source_file, r.id) for r in rows) == [("a.csv", 1), ("b.csv", 2)]
