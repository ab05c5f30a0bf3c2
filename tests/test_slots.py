from datetime import datetime

from pyspark.sql import functions as F

from slotyard.functions.slots import hour_of_request, slot_name_of_ts, slot_ts_of_name
from slotyard.operators.deliveries import slot_keys
from tests.builders import SLOT_FILES_DDL, utc

NAMES = {
    "stations.203003120900.csv": datetime(2030, 3, 12, 9, 0),
    "stations.203003122350.csv": datetime(2030, 3, 12, 23, 50),
    "stations.203202290010.csv": datetime(2032, 2, 29, 0, 10),
    "stations.203003122400.csv": None,   # hour 24
    "stations.203003121205.csv": None,   # minute off the grid
    "stations.20300312053.csv": None,    # eleven digits
    "stations.2030031205300.csv": None,  # thirteen digits
    "stations.203003120900.CSV": None,   # case matters
    "stations203003120900": None,        # no dot, no suffix
    "stations.203003120900.csv.tmp": None,
    "stations.203102290000.csv": None,   # 29 February of a common year
    "README.txt": None,
    "_SUCCESS": None,
}


def test_slot_names_parse_exactly(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "file_name STRING")
    got = dict(df.select("file_name", slot_ts_of_name("file_name").alias("ts")).collect())
    assert got == NAMES


def test_canonical_name_equals_slot_names(spark):
    rows = [(i, 1, "landing", f"landing/f1/{n}", n, 1, utc("2030-03-12T10:00:00"))
            for i, n in enumerate(NAMES)]
    keys = slot_keys(spark.createDataFrame(rows, SLOT_FILES_DDL)).collect()
    for row in keys:
        if NAMES[row.file_name] is None:
            assert (row.slot_ts, row.batch_hour, row.slot, row.canonical_name) == (None,) * 4
        else:
            assert row.canonical_name == row.file_name
            assert row.slot == row.slot_ts.minute // 10
            assert row.batch_hour == row.slot_ts.replace(minute=0)


def test_name_of_slot_round_trips(spark):
    df = spark.range(0, 432).select(
        F.timestamp_seconds(F.lit(1_899_331_200) + F.col("id") * 600).alias("ts"))
    back = df.select("ts", slot_ts_of_name(slot_name_of_ts("ts")).alias("again"))
    assert back.where(F.col("ts") != F.col("again")).count() == 0


def test_requested_hours_accept_unpadded_hours(spark):
    df = spark.createDataFrame([("20300312", "9"), ("20300312", "09"), ("20300312", "24"),
                                ("2030031", "1"), ("20300312", "x")], "d STRING, h STRING")
    got = [r.h for r in df.select(hour_of_request("d", "h").alias("h")).collect()]
    assert got == [datetime(2030, 3, 12, 9), datetime(2030, 3, 12, 9), None, None, None]
