"""Reports on stations: neighbours, sites, unusual elevations and the map archive."""

import glob
import math
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from slotyard.operators import anomalies, nearby
from slotyard.sources import map_archive
from slotyard.sources.csv_lines import csv_scan
from tests.builders import HEADER, Deliveries, utc

T0 = utc("2030-03-12T09:00:00")
POSITIONS_DDL = "id INT, lon DOUBLE, lat DOUBLE"


def haversine(one, other):
    (_, lon_a, lat_a), (_, lon_b, lat_b) = [(i, math.radians(x), math.radians(y)) for i, x, y in (one, other)]
    part = (math.sin((lat_a - lat_b) / 2) ** 2
            + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2)
    return 2 * nearby.EARTH_RADIUS_METRES * math.asin(min(1, math.sqrt(part)))


def crowded_places():
    """Made-up stations near both poles, the 180th meridian, the equator and one town."""
    draw, found = random.Random(1), []
    for lon, lat in ((0, 90), (10, -90), (180, 0), (-180, 0.001), (180, 71), (0, 0), (-3.7, 40.4)):
        for _ in range(40):
            x, y = lon + draw.uniform(-0.02, 0.02), lat + draw.uniform(-0.02, 0.02)
            if abs(lat) == 90:
                x = draw.uniform(-180, 180)
            found.append((len(found) + 1, (x + 180) % 360 - 180, max(-90.0, min(90.0, y))))
    return found


def test_nearby_pairs_equal_a_comparison_of_all_pairs(spark):
    stations = crowded_places()
    expected = {(a[0], b[0]): haversine(a, b) for a in stations for b in stations
                if a[0] < b[0] and haversine(a, b) <= 500}
    found = nearby.nearby_stations(spark.createDataFrame(stations, POSITIONS_DDL)).collect()
    assert len(found) == len(expected) > 100
    assert {(r.id_a, r.id_b): r.distance_m for r in found} == pytest.approx(expected, abs=0.01)


def test_positions_are_means_of_valid_rows(spark):
    d = Deliveries()
    # Rows made up for the test; the last two have no valid position.
    d.add_slot(1, T0, [HEADER, "1,a,b,1.0,2.0,3", "1,a,b,2.0,4.0,3", "1,a,b,2.0,91,3", "2,a,b,,5,3"])
    found = nearby.station_positions(csv_scan(*d.frames(spark))).collect()
    assert [tuple(r) for r in found] == [(1, 1.5, 3.0)]


def test_sites_follow_long_chains(spark):
    # A chain of 200 stations 300 metres apart with shuffled ids, a pair, and one alone.
    ids = random.Random(2).sample(range(10, 1000), 200)
    chain = [(station, n * 300 / 111_195, 0.0) for n, station in enumerate(ids)]
    others = [(5, 50.0, 50.0), (3, 50.0, 50.001), (7, -50.0, 50.0)]
    found = {r.id: (r.site_id, r.site_stations) for r in nearby.station_sites(
        spark.createDataFrame(chain + others, POSITIONS_DDL)).collect()}
    assert found == {station: (min(ids), 200) for station in ids} | {5: (3, 2), 3: (3, 2), 7: (7, 1)}


def test_anomalies_use_the_lower_median_of_all_feeds(spark):
    d = Deliveries()
    line = "7,a,b,1,2,{}".format
    d.add_slot(1, T0, [HEADER, line(100), line(110), line(111), "8,a,b,1,2,5"])
    d.add_slot(2, T0 + timedelta(minutes=70), [HEADER, line(100), line(89), line(89), "8,a,b,1,2,5"])
    d.add_slot(2, T0 + timedelta(minutes=130), [HEADER, line(100), line("n/a")])
    found = anomalies.elevation_anomalies(csv_scan(*d.frames(spark))).orderBy("batch_hour").collect()
    # Of 89 89 100 100 100 110 111 the median is 100; 110 is within reach.
    assert [tuple(r) for r in found] == [(7, T0.replace(tzinfo=None), 100, 3, 1, 11),
                                         (7, T0.replace(tzinfo=None) + timedelta(hours=1), 100, 3, 2, 11)]


def test_the_lower_median_of_an_even_number(spark):
    counted = spark.createDataFrame([(1, 5, 2), (1, 9, 2), (2, -3, 1)], "id INT, elevation INT, n BIGINT")
    assert sorted(tuple(r) for r in anomalies.usual_levels(counted).collect()) == [(1, 5), (2, -3)]


def test_one_map_sheet_is_read_without_most_of_the_archive(spark, tmp_path):
    draw = random.Random(3)
    rows = [(1, "f.csv", n, None, None, draw.uniform(-10, 10), draw.uniform(30, 50), n) for n in range(40_000)]
    rows += [(1, "f.csv", None, None, None, None, 5.0, 1), (1, "f.csv", 1, None, None, 200.0, 5.0, 1)]
    frame = spark.createDataFrame(rows, "feed_id BIGINT, source_file STRING, id INT, name STRING, address STRING, "
                                        "lon DOUBLE, lat DOUBLE, elevation INT")
    target = str(tmp_path / "map")
    map_archive.write_map_archive(frame, target, rows_per_file=500)
    back = map_archive.read_map_archive(spark, target)
    assert back.count() == len(rows) and back.where("sheet_x IS NULL").count() == 2
    groups = holding = 0
    for path in glob.glob(f"{target}/*.parquet"):
        file = pq.ParquetFile(path)
        for n in range(file.metadata.num_row_groups):
            group = file.metadata.row_group(n)
            sheets = {group.column(c).path_in_schema: group.column(c) for c in range(group.num_columns)}
            assert sheets["lon"].compression == "GZIP"
            ranges = [sheets[name].statistics for name in ("sheet_x", "sheet_y")]
            groups += 1
            holding += all(r.has_min_max and r.min <= at <= r.max for r, at in zip(ranges, (8, 320), strict=True))
    assert groups >= 80 and 1 <= holding <= groups / 20
    sheet = [r for r in rows if r[5] is not None and r[5] < 180 and (r[5] * 8 // 1, r[6] * 8 // 1) == (8, 320)]
    found = map_archive.sheet_report(back).where("sheet_x = 8 AND sheet_y = 320").first()
    assert (found.rows, found.stations, found.min_elevation) == (len(sheet), len(sheet), min(r[7] for r in sheet))
