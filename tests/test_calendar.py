"""Delivery scenarios over one feed and a few hours, built in the test."""

from datetime import timedelta

from slotyard.operators import calendar, deliveries
from slotyard.sources.csv_lines import csv_scan
from tests.builders import REQUESTS_DDL, Deliveries, feeds_frame, station_lines, utc

START, END = "2030-03-12 00:00:00", "2030-03-12 06:00:00"
H = [utc(f"2030-03-12T0{h}:00:00") for h in range(6)]


def slots(hour):
    return [hour + timedelta(minutes=10 * i) for i in range(6)]


def scenario(spark):
    d = Deliveries()
    for s in slots(H[0]):                               # six non-empty files
        d.add_slot(1, s, station_lines(100, 200))
    for s in slots(H[1]):                               # minutes 00 and 30 absent
        if s.minute not in (0, 30):
            d.add_slot(1, s, station_lines(5))
    for i, s in enumerate(slots(H[2])):                 # one full file, five zero-byte
        d.add_slot(1, s, station_lines(7) if i == 0 else None)
    for i, s in enumerate(slots(H[3])):                 # five full files, one header-only
        d.add_slot(1, s, station_lines(8) if i else ["id,name,address,lon,lat,elevation"])
    for i, s in enumerate(slots(H[4])[:5]):             # five slot files and an unrelated one
        d.add_slot(1, s, station_lines(9))
    d.add(1, "README.txt", ["made-up notes"], H[4] + timedelta(minutes=55))
    d.add(1, "stations.203003120450.CSV", station_lines(1), H[4] + timedelta(minutes=59))
    # hour 5: no file at all; upstream holds one non-empty and one empty copy
    d.add_slot(1, H[5], station_lines(3), zone="upstream")
    d.add_slot(1, H[5] + timedelta(minutes=10), None, zone="upstream")
    # hour 1's minute 30 is restorable upstream
    d.add_slot(1, H[1] + timedelta(minutes=30), station_lines(4), zone="upstream")
    slot_files, file_lines = d.frames(spark)
    feeds = feeds_frame(spark, [(1, H[0], None), (2, utc("2030-03-12T05:00:00"), H[5]),
                                (3, utc("2030-03-12T04:00:00"), None)])
    return feeds, slot_files, file_lines


def test_completeness_per_hour(spark):
    feeds, slot_files, _ = scenario(spark)
    status = calendar.slot_status(feeds, slot_files, START, END)
    got = {(r.feed_id, r.batch_hour.hour): (r.slot_count, r.complete)
           for r in calendar.batch_completeness(status).collect()}
    assert got == {(1, 0): (6, True), (1, 1): (4, False), (1, 2): (1, False),
                   (1, 3): (6, True), (1, 4): (5, False), (1, 5): (0, False),
                   (3, 4): (0, False), (3, 5): (0, False)}


def test_missing_and_delivered_partition_the_calendar(spark):
    feeds, slot_files, _ = scenario(spark)
    status = calendar.slot_status(feeds, slot_files, START, END)
    cal = calendar.feed_calendar(feeds, START, END)
    missing = calendar.missing_slots(status)
    delivered = status.where("delivered").select("feed_id", "slot_ts")
    assert cal.count() == 36 + 12
    assert missing.count() + delivered.count() == cal.count()
    assert missing.select("feed_id", "slot_ts").intersect(delivered).count() == 0
    got = {(r.slot_ts.hour, r.slot_ts.minute) for r in missing.where("feed_id = 1").collect()}
    assert {(1, 0), (1, 30)} <= got and (4, 50) in got and (3, 0) not in got


def test_backfill_restores_only_non_empty_upstream_copies(spark):
    feeds, slot_files, _ = scenario(spark)
    status = calendar.slot_status(feeds, slot_files, START, END)
    restored = {(r.slot_ts.hour, r.slot_ts.minute): r.upstream_file_id is not None
                for r in calendar.backfill_slots(status).where("restored").collect()}
    assert restored == {(5, 0): True, (1, 30): True}
    after = {r.batch_hour.hour: (r.delivered_slots, r.restored_slots, r.missing_slots,
                                 r.complete_after)
             for r in calendar.completeness_after_backfill(status).where("feed_id = 1").collect()}
    assert after[1] == (4, 1, 1, False)
    assert after[5] == (0, 1, 5, False)
    for delivered, restored_n, missing_n, _ in after.values():
        assert delivered + restored_n + missing_n == 6


def test_report_by_hour_laws(spark):
    feeds, slot_files, _ = scenario(spark)
    status = calendar.slot_status(feeds, slot_files, START, END)
    report = {(r.feed_id, r.batch_hour.hour): r for r in
              calendar.delivery_report_by_hour(status).collect()}
    for r in report.values():
        assert r.delivered + r.empty + r.absent == 6
    assert (report[(1, 2)].delivered, report[(1, 2)].empty) == (1, 5)
    assert report[(1, 5)].absent == 6 and report[(1, 5)].restorable == 1


def test_runs_sum_to_missing_and_do_not_touch(spark):
    feeds, slot_files, _ = scenario(spark)
    status = calendar.slot_status(feeds, slot_files, START, END)
    runs = calendar.missing_slot_runs(status).orderBy("feed_id", "run_start").collect()
    missing = calendar.missing_slots(status).groupBy("feed_id").count().collect()
    for row in missing:
        mine = [r for r in runs if r.feed_id == row.feed_id]
        assert sum(r.slots for r in mine) == row["count"]
        for a, b in zip(mine, mine[1:]):
            assert a.run_end < b.run_start
        for r in mine:
            assert r.run_end - r.run_start == timedelta(minutes=10 * r.slots)


def test_coverage_gives_zeros_to_silent_feeds(spark):
    feeds, slot_files, _ = scenario(spark)
    status = calendar.slot_status(feeds, slot_files, START, END)
    cov = {r.feed_id: r for r in calendar.feed_coverage(feeds, status).collect()}
    assert (cov[2].expected_slots, cov[2].coverage) == (0, None)
    assert (cov[3].expected_slots, cov[3].delivered_slots, cov[3].coverage) == (12, 0, 0.0)
    assert cov[1].complete_hours == 2
    assert cov[1].missing_after == 36 - cov[1].delivered_slots - cov[1].restored_slots


def test_gate_and_unexpected_files(spark):
    feeds, slot_files, _ = scenario(spark)
    gate = {r.feed_id: (r.file_count, r.ready) for r in
            deliveries.input_gate(feeds, slot_files).collect()}
    assert gate[2] == (0, False) and gate[1][1]
    odd = {r.file_name: r.read_as_csv for r in deliveries.unexpected_files(slot_files).collect()}
    assert odd == {"README.txt": False, "stations.203003120450.CSV": False}


def test_validate_requested_hours(spark):
    _, slot_files, _ = scenario(spark)
    requests = spark.createDataFrame(
        [(1, 1, "20300312", "1", utc("2030-03-12T09:00:00"), None),
         (2, 1, "20300312", "00", utc("2030-03-12T09:00:00"), False),
         (3, 1, "20300312", "1", utc("2030-03-12T10:00:00"), True)],
        "request_id BIGINT, feed_id BIGINT, batch_date STRING, batch_hour STRING, "
        "requested_at TIMESTAMP, allow_incomplete BOOLEAN")
    rows = calendar.validate_batch_hour(requests, slot_files).orderBy("request_id", "slot_ts")
    got = [(r.request_id, r.slot_ts.minute, r.restored) for r in rows.collect()]
    assert got == [(1, 0, False), (1, 30, True), (3, 0, False), (3, 30, True)]


def test_late_and_redelivered(spark):
    d = Deliveries()
    d.add_slot(1, H[0], station_lines(1), delay_minutes=71)        # 61 minutes after the end
    d.add_slot(1, H[1], station_lines(1), delay_minutes=70)        # exactly an hour: not late
    d.add_slot(1, H[2], station_lines(1), delay_minutes=12)
    d.add_slot(1, H[2], None, delay_minutes=3000)                  # delivered again, empty
    slot_files, _ = d.frames(spark)
    late = deliveries.late_deliveries(slot_files).collect()
    assert sorted(round(r.delay_seconds) for r in late) == [3660, 2990 * 60]
    again = deliveries.redelivered_files(slot_files).collect()
    assert [(r.deliveries, r.current_byte_size) for r in again] == [(2, 0)]
    stats = deliveries.delivery_delay_by_feed(slot_files).collect()[0]
    assert (stats.deliveries, stats.late) == (4, 2)
    assert stats.min_delay_seconds == 120.0


def test_restored_files_are_copied_into_landing(spark):
    built, slot = Deliveries(), utc("2030-03-12T05:00:00")
    lost, kept = slot, slot.replace(minute=10)
    source = built.add_slot(1, lost, station_lines(7, 8), zone="upstream")
    # An empty delivery that arrives after the request; the copy must still replace it.
    built.add_slot(1, lost, None, delay_minutes=600)
    built.add_slot(1, kept, station_lines(9))
    slot_files, file_lines = built.frames(spark)
    feeds = feeds_frame(spark, [(1, slot, None)])
    requests = spark.createDataFrame(
        [(1, 1, "20300312", "5", utc("2030-03-12T09:00:00"), None),
         (2, 1, "20300312", "05", utc("2030-03-12T10:00:00"), None)], REQUESTS_DDL)
    wanted = calendar.request_slots(requests)
    restored = calendar.attach_status(wanted, slot_files).where("restored")
    copies = calendar.landing_copies(restored, feeds, slot_files)
    (copy,) = copies.collect()
    assert copy.copied_from == source and copy.file_id > len(built.files)
    assert copy.path == "landing/f1/stations.203003120500.csv"
    files = slot_files.unionByName(copies.drop("copied_from"))
    lines = file_lines.unionByName(calendar.copied_lines(copies, file_lines))
    after = calendar.attach_status(wanted, files)
    assert {r.slot_ts.minute for r in after.where("delivered").collect()} == {0, 10}
    assert after.where("restored").count() == 0
    assert sorted(r.elevation for r in csv_scan(files, lines).collect()) == [7, 8, 9]
