"""The line-based CSV scan: edge cases and a brute-force check on whole tables."""

import csv
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from slotyard.sources.csv_lines import csv_scan, field_count, parse_station_lines
from slotyard.sources.listing import landing_state
from tests.builders import FILE_LINES_DDL, SLOT_FILES_DDL, utc
from tests.support import assert_same_bag, data_dir

INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"-?[0-9]+(\.[0-9]+)?")
BLANK = re.compile(r"[\x00-\x20]*")


def brute_force_row(text):
    """The station row a line gives, by the written rules, in plain Python."""
    fields = next(csv.reader([text]))
    fields += [""] * (6 - len(fields))

    def integer(s):
        if INT.fullmatch(s) and -2**31 <= int(s) < 2**31:
            return int(s)
        return None

    def decimal(s):
        return float(s) if DEC.fullmatch(s) else None

    text_or_null = [s if s != "" else None for s in fields[:6]]
    return (integer(fields[0]), text_or_null[1], text_or_null[2], decimal(fields[3]),
            decimal(fields[4]), integer(fields[5]))


def lines_frame(spark, texts):
    return spark.createDataFrame([(1, i + 2, t) for i, t in enumerate(texts)], FILE_LINES_DDL)


# Lines made up for the test, most of them deliberately malformed.
EDGE_CASES = [
    ('1," a, b ",10', (1, " a, b ", "10", None, None, None)),
    ('2,"q""r",20', (2, 'q"r', "20", None, None, None)),
    ("3,c,d,1.5,2,oops", (3, "c", "d", 1.5, 2.0, None)),
    ("4,d", (4, "d", None, None, None, None)),
    ("5,e,f,1,2,30,extra", (5, "e", "f", 1.0, 2.0, 30)),
    ("6,,,12.5,,", (6, None, None, 12.5, None, None)),
    ("7,f,g,1,2, 40", (7, "f", "g", 1.0, 2.0, None)),
    ("8,f,g,1,2,40 ", (8, "f", "g", 1.0, 2.0, None)),
    ("9,f,g,1,2,+40", (9, "f", "g", 1.0, 2.0, None)),
    ("10,f,g,1,2,4.0", (10, "f", "g", 1.0, 2.0, None)),
    ('11,f,g,1,2,"40"', (11, "f", "g", 1.0, 2.0, 40)),
    ("2147483648,f,g,1,2,-2147483648", (None, "f", "g", 1.0, 2.0, -2147483648)),
    ("ID-12,f,g, 1,2.,3", (None, "f", "g", None, None, 3)),
    ('12,"",x,1,2,3', (12, None, "x", 1.0, 2.0, 3)),
    ("13,Pza. O’Neil ,  doble  espacio,1,2,3", (13, "Pza. O’Neil ", "  doble  espacio", 1.0, 2.0, 3)),
    ("14,no\u00a0break,x,1,2,\u00a05", (14, "no\u00a0break", "x", 1.0, 2.0, None)),
]


@pytest.mark.parametrize("text,expected", EDGE_CASES)
def test_edge_cases(spark, text, expected):
    rows = parse_station_lines(lines_frame(spark, [text]), keep=()).collect()
    assert len(rows) == 1
    assert tuple(rows[0]) == expected
    assert brute_force_row(text) == expected


def test_blank_lines_and_first_line(spark):
    lines = spark.createDataFrame(
        [(1, 1, "1,a,b,1,2,3"), (1, 2, ""), (1, 3, "   "), (1, 4, "4,d,e,1,2,3")], FILE_LINES_DDL)
    assert [r.id for r in parse_station_lines(lines, keep=()).collect()] == [4]
    both = parse_station_lines(lines, keep=(), drop_first_line=False).collect()
    assert sorted(r.id for r in both) == [1, 4]


def test_field_count_ignores_quoted_commas(spark):
    texts = ['a,"b,c",d', "a,b,c,,,", "a", '"x ""y"", z",1', "", 'a,"unterminated,b']
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    got = [r.n for r in df.select(field_count(df.text).alias("n")).collect()]
    assert got == [3, 6, 1, 2, 1, 3]


def test_header_read_as_data(spark):
    lines = lines_frame(spark, ["\ufeffID,Name,Address,Lon,Lat,Elevation"])
    row = parse_station_lines(lines, keep=(), drop_first_line=False).collect()[0]
    assert tuple(row) == (None, "Name", "Address", None, None, None)


def test_only_csv_names_and_current_deliveries_are_scanned(spark):
    t = utc("2030-03-12T10:00:00")
    later = utc("2030-03-12T11:00:00")
    files = [(1, 1, "landing", "landing/f1/a.csv", "a.csv", 9, t),
             (2, 1, "landing", "landing/f1/a.csv", "a.csv", 9, later),  # replaces file 1
             (3, 1, "landing", "landing/f1/b.CSV", "b.CSV", 9, t),
             (4, 1, "upstream", "upstream/f1/c.csv", "c.csv", 9, t),
             (5, 2, "landing", "landing/f2/a.csv", "a.csv", 9, t)]
    lines = [(fid, n, text) for fid in (1, 2, 3, 4, 5)
             for n, text in ((1, "id,name,address,lon,lat,elevation"), (2, f"{fid},x,y,1,2,{fid}"))]
    rows = csv_scan(spark.createDataFrame(files, SLOT_FILES_DDL),
                    spark.createDataFrame(lines, FILE_LINES_DDL)).collect()
    assert sorted((r.feed_id, r.source_file, r.id) for r in rows) == [(1, "a.csv", 2), (2, "a.csv", 5)]


def test_ties_on_delivery_time_pick_the_larger_file_id(spark):
    t = utc("2030-03-12T10:00:00")
    files = [(7, 1, "landing", "landing/f1/a.csv", "a.csv", 3, t),
             (9, 1, "landing", "landing/f1/a.csv", "a.csv", 0, t),
             (8, 1, "landing", "landing/f1/a.csv", "a.csv", 5, t)]
    state = landing_state(spark.createDataFrame(files, SLOT_FILES_DDL)).collect()
    assert [(r.file_id, r.byte_size, r.deliveries) for r in state] == [(9, 0, 3)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_matches_brute_force(spark, folder):
    path = data_dir(folder)
    con = duckdb.connect()
    lines = con.execute(f"""
        WITH cur AS (SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY feed_id, path
                                         ORDER BY delivered_at DESC, file_id DESC) rn
            FROM '{path}/slot_files.parquet' WHERE zone = 'landing') WHERE rn = 1)
        SELECT c.feed_id, c.file_name, l.line_no, l.text
        FROM cur c JOIN '{path}/file_lines.parquet' l USING (file_id)
        WHERE c.file_name LIKE '%.csv'""").fetchall()
    expected = [(feed, name, *brute_force_row(text)) for feed, name, line_no, text in lines
                if line_no > 1 and not BLANK.fullmatch(text)]
    slot_files = spark.read.parquet(f"{path}/slot_files.parquet")
    file_lines = spark.read.parquet(f"{path}/file_lines.parquet")
    assert_same_bag(csv_scan(slot_files, file_lines).collect(), expected, "csv_scan")


def test_a_number_or_slot_name_with_a_line_break_is_none(spark):
    from slotyard.functions.numbers import strict_double, strict_int
    from slotyard.functions.slots import slot_ts_of_name

    rows = spark.createDataFrame([("49\r", "stations.203003120900.csv\n"), ("49\n", "x"),
                                  ("49", "stations.203003120900.csv")], "n string, name string")
    got = rows.select(strict_int(F.col("n")), strict_double(F.col("n")), slot_ts_of_name("name")).collect()
    assert [[v is None for v in r] for r in got] == [[True] * 3, [True] * 3, [False] * 3]
