"""Small input tables built inside the tests, in the layout of the real ones."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

FEEDS_DDL = ("feed_id BIGINT, feed_code STRING, landing_dir STRING, upstream_dir STRING, "
             "active_from TIMESTAMP, active_until TIMESTAMP")
SLOT_FILES_DDL = ("file_id BIGINT, feed_id BIGINT, zone STRING, path STRING, file_name STRING, "
                  "byte_size BIGINT, delivered_at TIMESTAMP")
FILE_LINES_DDL = "file_id BIGINT, line_no INT, text STRING"
REQUESTS_DDL = ("request_id BIGINT, feed_id BIGINT, batch_date STRING, batch_hour STRING, "
                "requested_at TIMESTAMP, allow_incomplete BOOLEAN")
RECORDS_DDL = ("record_seq BIGINT, stream_name STRING, shard_id STRING, arrived_at TIMESTAMP, "
               "partition_key STRING, data STRING")

HEADER = "id,name,address,lon,lat,elevation"


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def slot_name(ts: datetime) -> str:
    return f"stations.{ts:%Y%m%d%H%M}.csv"


class Deliveries:
    """Builds ``slot_files`` and ``file_lines`` rows for one or more feeds."""

    def __init__(self) -> None:
        self.files: list[tuple] = []
        self.lines: list[tuple] = []

    def add(self, feed_id: int, file_name: str, lines: list[str] | None, delivered_at: datetime,
            zone: str = "landing") -> int:
        file_id = len(self.files) + 1
        folder = f"landing/f{feed_id}" if zone == "landing" else f"upstream/f{feed_id}/csv"
        content = lines or []
        size = sum(len(line.encode("utf-8")) + 1 for line in content)
        self.files.append((file_id, feed_id, zone, f"{folder}/{file_name}", file_name, size,
                           delivered_at))
        for number, text in enumerate(content, start=1):
            self.lines.append((file_id, number, text))
        return file_id

    def add_slot(self, feed_id: int, slot: datetime, lines: list[str] | None,
                 delay_minutes: float = 12, zone: str = "landing") -> int:
        return self.add(feed_id, slot_name(slot), lines,
                        slot + timedelta(minutes=delay_minutes), zone)

    def frames(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return (spark.createDataFrame(self.files, SLOT_FILES_DDL),
                spark.createDataFrame(self.lines, FILE_LINES_DDL))


def feeds_frame(spark: SparkSession, feeds: list[tuple]) -> DataFrame:
    """``feeds`` from (feed_id, active_from, active_until) tuples."""
    rows = [(fid, f"nw{fid:05d}", f"landing/f{fid}", f"upstream/f{fid}/csv", start, end)
            for fid, start, end in feeds]
    return spark.createDataFrame(rows, FEEDS_DDL)


def station_lines(*elevations: int, first_id: int = 30000001) -> list[str]:
    """A header and one made-up station line per elevation."""
    rows = [HEADER]
    for n, elevation in enumerate(elevations):
        rows.append(f"{first_id + n},Estación {n},Calle {n},-3.7{n},40.4{n},{elevation}")
    return rows
