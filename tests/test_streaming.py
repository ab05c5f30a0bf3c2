"""Streams: running metrics and publishing survive a restart from the checkpoint."""

import json

import pytest


from slotyard.streaming import decode, metrics, publish
from slotyard.sources import raw_zone
from slotyard.sources.csv_lines import csv_scan
from tests.builders import RECORDS_DDL, Deliveries, station_lines, utc
from tests.support import assert_same_bag, data_dir

T0 = utc("2030-03-12T09:00:00")

# Made-up stream payloads covering the odd cases of the producer.
PAYLOADS = [
    '{"id": 30000001, "name": "\\"Plaza\\"", "address": "\\"Calle\\"", "lon": -3.7, "lat": 40.4, "elevation": 650}',
    '{"id": 30000002, "name": "Pza. G\\u00e1l", "address": "x", "lon": -3, "lat": 40, "elevation": -5}',
    '{"id": "30000003", "name": "a", "address": "b", "lon": 1.5, "lat": 2.5, "elevation": 10}',
    '{"id": 30000004, "name": "a", "address": "b", "lon": 1.5, "lat": 2.5, "elevation": "12"}',
    '{"id": 30000005, "name": "a", "address": "b", "lon": 1.5, "lat": 2.5, "elevation": 12.5}',
    '{"id": 30000006, "name": "a", "address": "b", "lon": 1.5, "lat": 2.5, "elevation": null}',
    '{"id": 30000007, "name": "a", "address": "b", "lon": 1.5, "lat": 2.5}',
    '{"id": 30000008, "name": "a", "address": "b", "lon": 1.5, "lat": 2.5, "elevation": 1e2}',
    '{"id": 30000009, "name": "a", "address": "b", "lon": "1.5", "lat": 2.5, "elevation": 3000000000}',
    '{"id": 30000010, "name": 5, "address": "b", "lon": 1.5, "lat": 2.5, "elevation": 7, "extra": 1}',
    '{"id": 30000011, "name": "a", "address": "b", "lon": 1.5, "la',
    '',
    '[1, 2]',
    '{"id": 99999999999, "elevation": 4}',
]


def records(spark, seqs):
    rows = [(seq, "stations", "shardId-000000000000", utc("2030-03-12T09:00:00"),
             "1" if seq % 3 == 0 else str(30000000 + seq), PAYLOADS[(seq - 1) % len(PAYLOADS)])
            for seq in seqs]
    return spark.createDataFrame(rows, RECORDS_DDL)


def test_decode_by_json_type(spark):
    got = {r.record_seq: r for r in decode.stream_decode(records(spark, range(1, 15))).collect()}
    assert (got[1].name, got[1].elevation, got[1].valid) == ('"Plaza"', 650, True)
    assert (got[2].name, got[2].lon, got[2].elevation) == ("Pza. Gál", -3.0, -5)
    assert got[3].id is None and got[3].elevation == 10
    assert [got[i].elevation for i in (4, 5, 6, 7, 8, 9)] == [None] * 6
    assert got[9].lon is None
    assert got[10].name is None and got[10].elevation == 7
    assert [got[i].valid for i in (11, 12, 13)] == [False, False, False]
    assert got[14].id is None and got[14].elevation == 4
    bad = {r.record_seq: r.reason for r in decode.stream_bad_records(records(spark, range(1, 15))).collect()}
    assert bad == {3: "bad_id", 4: "bad_elevation", 5: "bad_elevation", 6: "bad_elevation",
                   7: "bad_elevation", 8: "bad_elevation", 9: "bad_elevation",
                   11: "not_json", 12: "not_json", 13: "not_json", 14: "bad_id"}


def _write_part(spark, folder, seqs, name):
    write_records(spark, seqs, f"{folder}/{name}.parquet")


def write_records(spark, seqs, path):
    """One Parquet file of made-up records, timestamps in microseconds as Spark reads them."""
    records(spark, seqs).toPandas().to_parquet(path, coerce_timestamps="us",
                                               allow_truncated_timestamps=True)


def test_running_metrics_equal_batch_after_restart(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    out_k, ckpt_k = str(tmp_path / "out_k"), str(tmp_path / "ckpt_k")
    _write_part(spark, source, range(1, 20), "part-a")
    for by_key, o, c in ((False, out, ckpt), (True, out_k, ckpt_k)):
        stream = metrics.read_record_stream(spark, str(source))
        metrics.run_stream_metrics(stream, o, c, by_key=by_key).awaitTermination()
    _write_part(spark, source, range(20, 60), "part-b")
    _write_part(spark, source, range(60, 61), "part-c")
    for by_key, o, c in ((False, out, ckpt), (True, out_k, ckpt_k)):
        stream = metrics.read_record_stream(spark, str(source), max_files_per_trigger=1)
        metrics.run_stream_metrics(stream, o, c, by_key=by_key).awaitTermination()
    everything = records(spark, range(1, 61))
    expected = metrics.running_metrics(everything).collect()
    assert_same_bag(metrics.read_stream_metrics(spark, out).collect(), expected, "global")
    assert expected[0].records == 60
    expected_k = metrics.running_metrics_by_key(everything).collect()
    got_k = metrics.read_stream_metrics(spark, out_k, by_key=True)
    assert_same_bag(got_k.select("partition_key", "records", "min_elevation", "max_elevation",
                                 "average_elevation").collect(), expected_k, "by key")


def test_publish_survives_a_restart_without_loss_or_repeats(spark, tmp_path):
    d = Deliveries()
    # Made-up rows: two repeated lines with a bad elevation, one without an id.
    d.add_slot(1, T0, station_lines(10, 20) + ["30000009,a,b,1,2,n/a", "x,no,id,1,2,3",
                                               "30000009,a,b,1,2,n/a"])
    d.add_slot(1, utc("2030-03-12T09:10:00"), station_lines(30))
    slot_files, file_lines = d.frames(spark)
    raw, sink, ckpt = str(tmp_path / "raw"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    first = slot_files.where("file_id = 1")
    raw_zone.write_raw(raw_zone.file_contents(first, file_lines), raw)
    publish.publish_stream(publish.read_raw_stream(spark, raw), sink, ckpt).awaitTermination()
    raw_zone.write_raw(raw_zone.file_contents(slot_files.where("file_id = 2"), file_lines), raw)
    publish.publish_stream(publish.read_raw_stream(spark, raw), sink, ckpt).awaitTermination()
    got = publish.read_published(spark, sink).collect()
    rows = csv_scan(slot_files, file_lines).where("id IS NOT NULL").collect()
    expected = [(str(r.id), {k: v for k, v in r.asDict().items()
                             if k not in ("feed_id", "source_file") and v is not None})
                for r in rows]
    assert sorted((k, json.dumps(v, sort_keys=True)) for k, v in expected) == \
        sorted((r.partition_key, json.dumps(json.loads(r.data), sort_keys=True)) for r in got)
    assert len(got) == 5


def brute_force_decode(data):
    """The decoded fields of one payload, by the written rules, in plain Python."""
    try:
        obj = json.loads(data)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (False, None, None, None, None, None, None)

    def integer(v):
        ok = type(v) is int and -2**31 <= v < 2**31
        return v if ok else None

    def number(v):
        return float(v) if type(v) in (int, float) else None

    def text(v):
        return v if type(v) is str else None

    return (True, integer(obj.get("id")), text(obj.get("name")), text(obj.get("address")),
            number(obj.get("lon")), number(obj.get("lat")), integer(obj.get("elevation")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_brute_force(spark, folder):
    table = spark.read.parquet(f"{data_dir(folder)}/stream_records.parquet")
    expected = [(r.record_seq, *brute_force_decode(r.data))
                for r in table.select("record_seq", "data").collect()]
    got = decode.stream_decode(table).drop("partition_key", "arrived_at").collect()
    assert_same_bag(got, expected, "decode")


def test_record_table_as_a_folder_of_files(spark, tmp_path):
    from slotyard import entrypoints

    folder = tmp_path / "data"
    (folder / "stream_records.parquet").mkdir(parents=True)
    write_records(spark, range(1, 8), str(folder / "stream_records.parquet" / "part-0.parquet"))
    write_records(spark, range(8, 15), str(folder / "stream_records.parquet" / "part-1.parquet"))
    got = entrypoints.stream_metrics(spark, str(folder)).collect()
    assert got[0].records == 14


def test_text_after_the_object_makes_a_record_invalid(spark):
    # Two of them end in their own length, as the decoder's wrapping does.
    # Payloads made up for the test.
    payloads = ['{"id":1,"elevation":5}', '{"id":1,"elevation":5} junk', '{"id":1}{"elevation":5}',
                '{"id":1}],[5', '{"id":1,"id":2}', '[1]', '', '{"id":1,"elevation":5},25', '{"id":1},13,null']
    rows = [(n, "stations", "s", utc("2030-03-12 09:00:00"), "1", p) for n, p in enumerate(payloads)]
    found = decode.stream_decode(spark.createDataFrame(rows, RECORDS_DDL)).orderBy("record_seq").collect()
    assert [(r.valid, r.elevation) for r in found] == [(True, 5)] + [(False, None)] * 8
