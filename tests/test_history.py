"""What runs leave behind: metrics as of a moment, stored summaries, corrections, publication."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from slotyard.operators.publication import publication_delay
from slotyard.plans import history, summaries
from slotyard.sources.csv_lines import csv_scan
from slotyard.sources.sinks import read_partitioned_parquet
from slotyard.sources.warehouse import read_warehouse_table
from tests.builders import ( RECORDS_DDL, REQUESTS_DDL, Deliveries, slot_name,
                            station_lines, utc)
from tests.support import assert_same_bag

T0 = utc("2030-03-12T09:00:00")


def naive(moment):
    return moment.replace(tzinfo=None)


def test_runs_see_the_files_of_their_moment(spark, tmp_path):
    draw, d, events = random.Random(4), Deliveries(), []
    for n in range(120):
        # A few paths delivered again and again, some at the same moment, some without rows.
        slot, minute = T0 + timedelta(minutes=10 * draw.randrange(9)), draw.randrange(100)
        values = [draw.randrange(100) for _ in range(draw.randrange(3))]
        feed = 1 + n % 2
        d.add(feed, slot_name(slot), station_lines(*values), T0 + timedelta(minutes=minute))
        events.append((feed, slot, minute, values))
    requests = [(n, 1 + n % 3, "20300312", str(n % 20), T0 + timedelta(minutes=draw.randrange(-5, 110)), None)
                for n in range(90)]
    requests.append((99, 1, "20300312\n", "9", T0, None))
    frames = (spark.createDataFrame(requests, REQUESTS_DDL), *d.frames(spark))
    expected, done = [], set()
    for request, feed, _, hour, at, _ in sorted(requests[:-1], key=lambda r: (r[4], r[0])):
        now = {slot: values for f, slot, minute, values in sorted(events, key=lambda e: e[2])
               if f == feed and T0 + timedelta(minutes=minute) <= at}
        if now and (feed, hour) not in done:
            done.add((feed, hour))
            values = [v for some in now.values() for v in some]
            expected.append((feed, naive(T0.replace(hour=int(hour))), request, naive(at), len(values),
                             min(values, default=None), max(values, default=None),
                             sum(values) / len(values) if values else None))
    store = str(tmp_path / "warehouse")
    for _ in range(2):
        found = history.metrics_run_history(*frames, store, "low_high", "mean")
        assert_same_bag(found.collect(), expected, "history")
    assert read_warehouse_table(spark, store, "low_high").count() == len(expected) > 30


@pytest.mark.parametrize("size", [1, 2, 7, 16, 33])
def test_blocks_cover_every_stretch_once(spark, size):
    stretches = [(a, b) for a in range(size) for b in range(a + 1, size + 1)]
    frame = spark.createDataFrame(stretches, "first BIGINT, end BIGINT")
    for row in frame.select("*", history._blocks(F.col("first"), F.col("end")).alias("blocks")).collect():
        covered = [run for block in row.blocks for run in range(block["size"] * block["block"],
                                                                block["size"] * (block["block"] + 1))]
        assert sorted(covered) == list(range(row["first"], row["end"]))


def test_only_hours_with_new_deliveries_are_summed_up_again(spark, tmp_path):
    d, store = Deliveries(), str(tmp_path / "warehouse")
    d.add_slot(1, T0, station_lines(1, 2, 30))
    d.add_slot(2, T0 + timedelta(hours=1), station_lines(5))
    summaries.refresh_summaries(*d.frames(spark), store)
    d.add_slot(1, T0, station_lines(7), delay_minutes=300)
    latest = summaries.refresh_summaries(*d.frames(spark), store)
    assert read_warehouse_table(spark, store, "hour_summaries").count() == 3
    summaries.refresh_summaries(*d.frames(spark), store)
    assert read_warehouse_table(spark, store, "hour_summaries").count() == 3
    found = summaries.metrics_last_hours(latest, "2030-03-12 08:00", "2030-03-12 12:00", hours=2)
    # Both feeds list the same station.
    assert [tuple(r)[1:] for r in found.orderBy("last_hour").collect()] == [
        (1, 1, 7, 7, 7.0, 7), (2, 1, 5, 7, 6.0, 5), (1, 1, 5, 5, 5.0, 5)]


def test_sketches_stay_close_to_a_full_scan(spark, tmp_path):
    d, draw, values = Deliveries(), random.Random(5), []
    for n in range(30):
        own = [draw.randrange(5000) for _ in range(400)]
        d.add_slot(1 + n % 3, T0 + timedelta(minutes=10 * n), station_lines(*own, first_id=30_000_000 + 200 * n))
        values += own
    latest = summaries.refresh_summaries(*d.frames(spark), str(tmp_path / "warehouse"))
    row = summaries.metrics_last_hours(latest, "2030-03-12 13:00", "2030-03-12 14:00").first()
    assert row.rows == len(values) and row.stations == pytest.approx(400 + 29 * 200, rel=0.05)
    assert sum(v < row.median_elevation for v in values) <= 0.52 * len(values)
    assert sum(v > row.median_elevation for v in values) <= 0.52 * len(values)


def test_corrections_keep_the_first_report(spark, tmp_path):
    d, store = Deliveries(), str(tmp_path / "warehouse")
    d.add_slot(1, T0, station_lines(1, 3))
    d.add_slot(1, T0 + timedelta(hours=1), station_lines(4))
    assert summaries.metrics_corrections(*d.frames(spark), store).count() == 0
    d.add_slot(1, T0, station_lines(5), delay_minutes=200)                          # changed later
    d.add_slot(1, T0 + timedelta(hours=1), station_lines(4), delay_minutes=200)     # the same again
    for _ in range(2):
        found = summaries.metrics_corrections(*d.frames(spark), store).collect()
        assert [tuple(r) for r in found] == [(1, naive(T0), 2, 1, 1, 5, 3, 5, 2.0, 5.0,
                                              naive(T0 + timedelta(minutes=200)))]
        assert read_warehouse_table(spark, store, "hourly_metrics").count() == 3


def test_publication_counts_each_record_once(spark):
    d = Deliveries()
    sent = d.add_slot(1, T0, station_lines(1, 2), delay_minutes=0)
    never = d.add_slot(1, T0 + timedelta(minutes=10), station_lines(3), delay_minutes=0)
    d.add(1, "notes.txt", ["made-up notes"], T0)
    d.add_slot(1, T0 + timedelta(minutes=20), None)
    records = [(n, "stations", "s", T0 + timedelta(seconds=second), "1", "") for n, second in ((1, -2), (2, 5.5))]
    log = [(1, sent, 1, T0), (2, sent, 1, T0), (3, sent, 2, T0), (4, sent, None, T0), (5, sent, 77, T0), (6, 88, 2, T0)]
    found = publication_delay(
        d.frames(spark)[0], spark.createDataFrame(log, "entry_id BIGINT, file_id BIGINT, record_seq BIGINT, sent_at TIMESTAMP"),
        spark.createDataFrame(records, RECORDS_DDL)).orderBy("file_id").collect()
    assert [(r.file_id, *tuple(r)[4:]) for r in found] == [(sent, 2, -2.0, 5.5, 1.75), (never, 0, None, None, None)]
