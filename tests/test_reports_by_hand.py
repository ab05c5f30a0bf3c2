"""Reports on a few made-up deliveries, compared with rows written out by hand."""

import json
from datetime import date, timedelta

import pytest

from slotyard import entrypoints
from tests.builders import HEADER, RECORDS_DDL, Deliveries, feeds_frame, utc
from tests.support import assert_same_bag

T0 = utc("2030-03-12T09:00:00")
FIRST, SECOND, LATER = "stations.203003120900.csv", "stations.203003120910.csv", "stations.203003121000.csv"
COPY = "8,b,y,3.0,4.0,20"


def at(minutes):
    return (T0 + timedelta(minutes=minutes)).replace(tzinfo=None)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two feeds; the first slot is delivered again, the second has no header and bad lines."""
    d = Deliveries()
    d.add_slot(1, T0, [HEADER, "7,old,x,1.0,2.0,99"])                                          # 1, replaced
    d.add_slot(1, T0, ["﻿ID,name,address,lon,lat,elevation", "7,a,x,1.0,2.0,10", COPY, COPY, ""],
               delay_minutes=70)                                                               # 2
    d.add_slot(1, T0 + timedelta(minutes=10), ["7,lost,x,1.0,2.0,1", "7,,x,1.5,2.0,12", "x,c,z,1,2,3",
                                               "9,short", "9,d,,,5.0,n/a"])                    # 3
    d.add_slot(2, T0 + timedelta(minutes=60), [HEADER, "8,b2,y,3.0,4.5,30"])                   # 4
    d.add(2, "notes.txt", ["made-up notes"], T0)                                               # 5
    d.add_slot(2, T0 + timedelta(minutes=10), None)                                            # 6, zero bytes
    slot_files, file_lines = d.frames(spark)
    # Payloads made up for the test: one sent twice, and one that cannot be read.
    sent = [(1, "7", {"id": 7}, 0), (2, "7", {"id": 7}, 2), (3, "1", {"id": 5}, 3), (4, "7", None, 4)]
    records = [(seq, "stations", "s", T0 + timedelta(minutes=m), key, json.dumps(data) if data else "{")
               for seq, key, data, m in sent]
    path = str(tmp_path_factory.mktemp("data"))
    hour = timedelta(hours=1)
    for name, frame in {"slot_files": slot_files, "file_lines": file_lines,
                        "stream_records": spark.createDataFrame(records, RECORDS_DDL),
                        "feeds": feeds_frame(spark, [(1, T0, T0 + hour), (2, T0 + hour, T0 + 2 * hour)])}.items():
        frame.write.parquet(f"{path}/{name}.parquet")
    return path


EXPECTED = {
    "file_manifest": [
        (1, f"landing/f1/{FIRST}", FIRST, 2, 89, at(70)), (1, f"landing/f1/{SECOND}", SECOND, 3, 69, at(22)),
        (2, f"landing/f2/{LATER}", LATER, 4, 52, at(72)), (2, "landing/f2/notes.txt", "notes.txt", 5, 14, at(0)),
        (2, f"landing/f2/{SECOND}", SECOND, 6, 0, at(22))],
    # By feed, file, id and so on, each with NULLs first.
    "preview": [
        (1, FIRST, 7, "a", "x", 1.0, 2.0, 10), (1, FIRST, 8, "b", "y", 3.0, 4.0, 20),
        (1, FIRST, 8, "b", "y", 3.0, 4.0, 20), (1, SECOND, None, "c", "z", 1.0, 2.0, 3),
        (1, SECOND, 7, None, "x", 1.5, 2.0, 12), (1, SECOND, 9, "d", None, None, 5.0, None),
        (1, SECOND, 9, "short", None, None, None, None), (2, LATER, 8, "b2", "y", 3.0, 4.5, 30)],
    "metrics_by_feed": [(1, 7, 3, 20, 13.0), (2, 1, 30, 30, 30.0)],
    "metrics_by_batch_hour": [(1, at(0), 7, 3, 20, 13.0), (2, at(60), 1, 30, 30, 30.0)],
    "metrics_by_station": [(None, 1, 3, 3, 3.0), (7, 2, 10, 12, 11.0), (8, 3, 20, 30, 70 / 3),
                           (9, 2, None, None, None)],
    "null_counts_by_file": [(1, FIRST, 3, 0, 0, 0, 0, 0, 0), (1, SECOND, 4, 1, 1, 2, 2, 1, 2),
                            (2, LATER, 1, 0, 0, 0, 0, 0, 0)],
    "headerless_files": [(1, SECOND, "7,lost,x,1.0,2.0,1")],
    "duplicate_lines": [(1, FIRST, COPY, 2)],
    "bad_row_quarantine": [(1, SECOND, 3, "x,c,z,1,2,3", "bad_id"), (1, SECOND, 4, "9,short", "short"),
                           (1, SECOND, 5, "9,d,,,5.0,n/a", "bad_lon")],
    "station_changes": [(1, 7, at(10), at(0), 10, 12)],
    "position_jitter": [(1, 7, 2, 0.5, 0.0), (1, 8, 1, 0.0, 0.0), (2, 8, 1, 0.0, 0.0)],
    "station_registry": [(7, None, "x", 1.5, 2.0, 12, 1, SECOND, at(10)), (8, "b2", "y", 3.0, 4.5, 30, 2, LATER, at(60)),
                         (9, "d", None, None, 5.0, None, 1, SECOND, at(10))],
    "stream_file_reconciliation": [(5, 0, 1, 1), (7, 2, 2, 0), (8, 3, 0, -3), (9, 2, 0, -2)],
    "repeated_stream_payloads": [("7", '{"id": 7}', 2, 1, at(0), at(2), 120.0)],
    # Feed 1 has two of six slots and three bad lines of seven. No delivery came over an hour after its slot's end.
    "feed_health_by_day": [(1, date(2030, 3, 12), 2 / 6, 0.0, 3 / 7), (2, date(2030, 3, 12), 1 / 6, 0.0, 0.0)],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(spark, folder, name):
    found = getattr(entrypoints, name)(spark, folder).collect()
    assert_same_bag(found, EXPECTED[name], name)
    if name == "preview":
        assert [tuple(row) for row in found] == EXPECTED[name]
