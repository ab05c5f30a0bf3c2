"""One function per report or job, each taking ``(spark, data_dir)``.

``data_dir`` holds the input tables (see ``slotyard.sources.tables``). Reports
return a DataFrame without acting on it. Jobs that write (conversion, sinks,
warehouse appends, streams) write into a new folder under the session's shared
folder (``spark.checkpoint.dir``) and return what they wrote, read back.

Jobs given a ``warehouse`` or ``target`` folder write there instead, and add to what earlier runs
left in it.

Slot calendars cover the range ``[start, end)`` in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotyard.operators import (anomalies, calendar, deliveries, health, metrics, nearby,
                                publication, quality, reconcile, records)
from slotyard.plans import history, jobs, summaries
from slotyard.functions.slots import hour_of_request
from slotyard.session import new_run_dir, shared_dir, use_utc
from slotyard.sources import csv_lines, map_archive, raw_zone, sinks
from slotyard.sources import warehouse as tables
from slotyard.sources.listing import current_csv_files
from slotyard.sources.tables import read_table, table_path
from slotyard.streaming import archive, decode, publish, retries, sessions
from slotyard.streaming import metrics as stream_metrics_mod

# The range of the slot calendars unless the caller gives another, UTC.
REPORT_START = "2030-03-11 00:00:00"
REPORT_END = "2030-03-14 00:00:00"


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def _scan(spark: SparkSession, data_dir: str, with_line_no: bool = False) -> DataFrame:
    slot_files, file_lines = _tables(spark, data_dir, "slot_files", "file_lines")
    return csv_lines.csv_scan(slot_files, file_lines, with_line_no=with_line_no)


def _status(spark: SparkSession, data_dir: str, start: str, end: str) -> tuple[DataFrame, DataFrame]:
    feeds, slot_files = _tables(spark, data_dir, "feeds", "slot_files")
    return feeds, calendar.slot_status(feeds, slot_files, start, end)


def _folder(spark: SparkSession, label: str, name: str, chosen: str | None) -> str:
    """The folder the caller chose, or a new one of this run."""
    return chosen or f"{new_run_dir(spark, label)}/{name}"


# --- file names, listings and deliveries -----------------------------------

def slot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed file with its slot, batch hour and canonical name."""
    (slot_files,) = _tables(spark, data_dir, "slot_files")
    return deliveries.slot_keys(slot_files)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files in each landing folder now, with their current delivery."""
    (slot_files,) = _tables(spark, data_dir, "slot_files")
    return deliveries.file_manifest(slot_files)


def input_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: files in the landing folder, and whether a batch may start."""
    feeds, slot_files = _tables(spark, data_dir, "feeds", "slot_files")
    return deliveries.input_gate(feeds, slot_files)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing paths delivered more than once, and which delivery is current."""
    (slot_files,) = _tables(spark, data_dir, "slot_files")
    return deliveries.redelivered_files(slot_files)


def unexpected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files whose names are not slot names (kept out of slot counts)."""
    (slot_files,) = _tables(spark, data_dir, "slot_files")
    return deliveries.unexpected_files(slot_files)


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot files that reached landing more than an hour after their slot ended."""
    (slot_files,) = _tables(spark, data_dir, "slot_files")
    return deliveries.late_deliveries(slot_files).select(
        "file_id", "feed_id", "file_name", "slot_ts", "delivered_at", "delay_seconds")


def delivery_delay_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: delay statistics of slot-file deliveries and the late count."""
    (slot_files,) = _tables(spark, data_dir, "slot_files")
    return deliveries.delivery_delay_by_feed(slot_files)


# --- calendars, completeness and backfill -----------------------------------

def missing_slots(spark: SparkSession, data_dir: str, start: str = REPORT_START,
                  end: str = REPORT_END) -> DataFrame:
    """Expected slots no non-empty landing file covers."""
    return calendar.missing_slots(_status(spark, data_dir, start, end)[1])


def _copy_restored(copies: DataFrame, file_lines: DataFrame, folder: str) -> None:
    """Writes copied deliveries and their lines as tables ``slot_files`` and
    ``file_lines`` of ``folder``, to be added to those of the same name."""
    copies.drop("copied_from").write.parquet(table_path(folder, "slot_files"))
    calendar.copied_lines(copies, file_lines).write.parquet(table_path(folder, "file_lines"))


def backfill_slots(spark: SparkSession, data_dir: str, start: str = REPORT_START,
                   end: str = REPORT_END) -> DataFrame:
    """Missing slots, and which the upstream copies restore.

    The restored files join the delivered set: they are copied into landing
    with their lines (see ``_copy_restored``), stamped with the time of the run.
    """
    feeds, slot_files, file_lines = _tables(spark, data_dir, "feeds", "slot_files", "file_lines")
    status = calendar.slot_status(feeds, slot_files, start, end)
    status = status.checkpoint(eager=True)
    restored = (status.where(F.col("restored"))
                .withColumn("copied_at", F.current_timestamp()))
    copies = calendar.landing_copies(restored, feeds, slot_files, copied_at="copied_at")
    _copy_restored(copies, file_lines, new_run_dir(spark, "backfill_slots"))
    return calendar.backfill_slots(status)


def batch_completeness(spark: SparkSession, data_dir: str, start: str = REPORT_START,
                       end: str = REPORT_END) -> DataFrame:
    """Per feed and calendar hour: delivered slots and completeness."""
    return calendar.batch_completeness(_status(spark, data_dir, start, end)[1])


def completeness_after_backfill(spark: SparkSession, data_dir: str, start: str = REPORT_START,
                                end: str = REPORT_END) -> DataFrame:
    """Per feed and calendar hour: completeness before and after the backfill."""
    return calendar.completeness_after_backfill(_status(spark, data_dir, start, end)[1])


def missing_slot_runs(spark: SparkSession, data_dir: str, start: str = REPORT_START,
                      end: str = REPORT_END) -> DataFrame:
    """Outage windows of consecutive missing slots."""
    return calendar.missing_slot_runs(_status(spark, data_dir, start, end)[1])


def feed_coverage(spark: SparkSession, data_dir: str, start: str = REPORT_START,
                  end: str = REPORT_END) -> DataFrame:
    """Per feed: delivered share of the calendar and what upstream can restore."""
    feeds, status = _status(spark, data_dir, start, end)
    return calendar.feed_coverage(feeds, status)


def delivery_report_by_hour(spark: SparkSession, data_dir: str, start: str = REPORT_START,
                            end: str = REPORT_END) -> DataFrame:
    """Per feed and calendar hour: delivered, empty, absent, restorable, late, redelivered."""
    return calendar.delivery_report_by_hour(_status(spark, data_dir, start, end)[1])


def feed_health_by_day(spark: SparkSession, data_dir: str, start: str = REPORT_START,
                       end: str = REPORT_END) -> DataFrame:
    """Per feed and calendar day: delivered share of slots, late share of
    deliveries and bad share of data lines."""
    feeds, slot_files, file_lines = _tables(spark, data_dir, "feeds", "slot_files", "file_lines")
    status = calendar.slot_status(feeds, slot_files, start, end)
    return health.feed_health_by_day(status, slot_files,
                                     quality.data_lines(slot_files, file_lines))


def validate_batch_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch request: missing slots of the hour and whether each is restorable.

    The restorable files are copied into landing with their lines (see
    ``_copy_restored``).
    """
    feeds, slot_files, file_lines, requests = _tables(spark, data_dir, "feeds", "slot_files",
                                                      "file_lines", "batch_requests")
    status = calendar.attach_status(calendar.request_slots(requests), slot_files)
    status = status.checkpoint(eager=True)
    copies = calendar.landing_copies(status.where(F.col("restored")), feeds, slot_files)
    _copy_restored(copies, file_lines, new_run_dir(spark, "validate_batch_hour"))
    return calendar.missing_in_requests(status)


# --- the CSV scan and row-level views ---------------------------------------

def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current landing '.csv' files as one station table, first lines dropped."""
    return _scan(spark, data_dir)


def csv_scan_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same files with every line read as data."""
    slot_files, file_lines = _tables(spark, data_dir, "slot_files", "file_lines")
    return csv_lines.csv_scan_headerless(slot_files, file_lines)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 50 station rows in a stated total order."""
    return records.preview(_scan(spark, data_dir), 50)


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station rows typed strictly; a bad or missing number fails the run."""
    slot_files, file_lines = _tables(spark, data_dir, "slot_files", "file_lines")
    return records.typed_records(slot_files, file_lines)


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station row as JSON text, name and address in literal quotes."""
    return records.json_encode(_scan(spark, data_dir))


# --- metrics -----------------------------------------------------------------

def min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest elevation over all delivered rows."""
    return metrics.min_max(_scan(spark, data_dir))


def average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean elevation over all delivered rows."""
    return metrics.average(_scan(spark, data_dir))


def elevation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, highest and mean elevation in one pass."""
    return metrics.elevation_metrics(_scan(spark, data_dir))


def metrics_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: row count and elevation metrics."""
    return metrics.metrics_by(_scan(spark, data_dir), ["feed_id"])


def metrics_by_batch_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and batch hour: elevation metrics over the slot files of the hour."""
    return metrics.metrics_by_batch_hour(_scan(spark, data_dir))


def metrics_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current file: elevation metrics."""
    return metrics.metrics_by(_scan(spark, data_dir), ["feed_id", "source_file"])


def metrics_by_station_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station id and batch hour: elevation metrics over the slot files of the hour."""
    return metrics.metrics_by_station_hour(_scan(spark, data_dir))


def metrics_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station id (NULL ids as one group): row count and elevation metrics."""
    return metrics.metrics_by(_scan(spark, data_dir), ["id"])


def station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and station: slot files whose elevation differs from the
    station's previous slot file."""
    return metrics.station_changes(_scan(spark, data_dir))


def position_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and station: slot files with a position, and the lon and lat range."""
    return metrics.position_jitter(_scan(spark, data_dir))


def elevation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station hours with an elevation over 10 metres from the station's usual one."""
    return anomalies.elevation_anomalies(_scan(spark, data_dir))


def nearby_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations under different ids at most 500 metres apart."""
    return nearby.nearby_stations(nearby.station_positions(_scan(spark, data_dir)))


def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's site: stations linked by steps of at most 500 metres."""
    positions = nearby.station_positions(_scan(spark, data_dir))
    shared_dir(spark)
    return nearby.station_sites(positions.checkpoint(eager=True))


def station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station id: its latest name, address, position and elevation."""
    return metrics.station_registry(_scan(spark, data_dir, with_line_no=True))


def metrics_replay_by_hour(spark: SparkSession, data_dir: str, start: str = REPORT_START,
                           end: str = REPORT_END) -> DataFrame:
    """The history hourly metrics runs would have appended, rebuilt.

    The hourly rows are appended to the ``min_max`` and ``average`` tables of a
    new warehouse, keyed by hour, and read back from there.
    """
    replay = metrics.metrics_replay_by_hour(_scan(spark, data_dir), start, end)
    replay = replay.checkpoint(eager=True)
    store = f"{new_run_dir(spark, 'metrics_replay_by_hour')}/warehouse"
    tables.append_new(replay.select("batch_hour", "rows", "min_elevation", "max_elevation"),
                         store, "min_max", ["batch_hour"])
    tables.append_new(replay.select("batch_hour", "average_elevation"),
                         store, "average", ["batch_hour"])
    low_high = tables.read_warehouse_table(spark, store, "min_max")
    mean = tables.read_warehouse_table(spark, store, "average")
    return (low_high.join(mean, "batch_hour")
            .select("batch_hour", "rows", "min_elevation", "max_elevation", "average_elevation"))


# --- data quality ---------------------------------------------------------------

def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current landing file: lines, rows read, and empty / no_rows / data."""
    slot_files, file_lines = _tables(spark, data_dir, "slot_files", "file_lines")
    return quality.file_row_counts(slot_files, file_lines)


def bad_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad data lines with a reason. One pass writes the quarantined lines and
    the clean rows to folders of their own; the quarantine is read back."""
    slot_files, file_lines = _tables(spark, data_dir, "slot_files", "file_lines")
    target = f"{new_run_dir(spark, 'bad_row_quarantine')}/lines"
    quality.write_line_outcomes(slot_files, file_lines, target)
    return quality.read_line_outcomes(spark, target)[1]


def null_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: rows and NULLs per typed column."""
    return quality.null_counts_by_file(_scan(spark, data_dir))


def headerless_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current '.csv' files whose first line is not the header."""
    slot_files, file_lines = _tables(spark, data_dir, "slot_files", "file_lines")
    return quality.headerless_files(slot_files, file_lines)


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines repeated within one file."""
    slot_files, file_lines = _tables(spark, data_dir, "slot_files", "file_lines")
    return quality.duplicate_lines(slot_files, file_lines)


# --- sinks and jobs ------------------------------------------------------------

def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station rows written as gzip Parquet (replacing the target), read back."""
    target = f"{new_run_dir(spark, 'parquet_sink')}/stations"
    return sinks.parquet_sink(_scan(spark, data_dir), target)


def sorted_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station rows as gzip Parquet per feed and file, sorted by id, read back."""
    rows = _scan(spark, data_dir, with_line_no=True)
    target = f"{new_run_dir(spark, 'sorted_parquet')}/stations"
    sinks.write_partitioned_parquet(rows, target, replace="all")
    return sinks.read_partitioned_parquet(spark, target, rows.schema)


def json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station rows as JSON Lines in a folder of their own, read back."""
    folder = f"{new_run_dir(spark, 'json_sink')}/stations"
    return sinks.json_sink(_scan(spark, data_dir), folder)


def convert_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each current landing '.csv' file converted to its own Parquet partition."""
    target = _folder(spark, "convert_job", "parquet", target)
    (slot_files,) = _tables(spark, data_dir, "slot_files")
    return jobs.convert_job(_scan(spark, data_dir, with_line_no=True), target,
                            files=current_csv_files(slot_files))


def ingest_batch(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The landing zone copied into a raw zone, and what the raw zone holds."""
    slot_files, file_lines = _tables(spark, data_dir, "slot_files", "file_lines")
    raw = _folder(spark, "ingest_batch", "raw", target)
    return raw_zone.ingest_landing(slot_files, file_lines, raw)


def metrics_job(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                database: str | None = None, batch_id: str | None = None) -> DataFrame:
    """The metrics job: one scan, one row appended to min_max and to average.

    The tables lie in the ``warehouse`` folder, or in a ``database`` of the session's catalog.
    """
    store = _folder(spark, "metrics_job", "warehouse", warehouse)
    return jobs.metrics_job(_scan(spark, data_dir), store, batch_id=batch_id, database=database)


def metrics_run_history(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The metrics job run once per batch request, each on the files delivered by then."""
    requests, slot_files, file_lines = _tables(spark, data_dir, "batch_requests", "slot_files", "file_lines")
    store = _folder(spark, "metrics_run_history", "warehouse", warehouse)
    return history.metrics_run_history(requests, slot_files, file_lines, store)


def metrics_last_day(spark: SparkSession, data_dir: str, start: str = REPORT_START, end: str = REPORT_END,
                     warehouse: str | None = None) -> DataFrame:
    """The metrics of any 24 hours, from one stored summary per feed and hour."""
    slot_files, file_lines = _tables(spark, data_dir, "slot_files", "file_lines")
    store = _folder(spark, "metrics_last_day", "warehouse", warehouse)
    return summaries.metrics_last_hours(summaries.refresh_summaries(slot_files, file_lines, store), start, end)


def metrics_corrections(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Hourly metrics that later deliveries corrected: as first reported, and final."""
    slot_files, file_lines = _tables(spark, data_dir, "slot_files", "file_lines")
    store = _folder(spark, "metrics_corrections", "warehouse", warehouse)
    return summaries.metrics_corrections(slot_files, file_lines, store)


def map_sheet_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All station rows archived in map order, and a report per map sheet."""
    target = f"{new_run_dir(spark, 'map_sheet_archive')}/stations"
    map_archive.write_map_archive(_scan(spark, data_dir), target)
    return map_archive.sheet_report(map_archive.read_map_archive(spark, target))


def warehouse_append(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """One warehouse row per batch key, first run wins; reruns add nothing."""
    (requests,) = _tables(spark, data_dir, "batch_requests")
    runs = requests.select("feed_id", hour_of_request("batch_date", "batch_hour").alias("batch_hour"),
                           "request_id", "requested_at")
    store = _folder(spark, "warehouse_append", "warehouse", warehouse)
    return tables.append_runs(runs, store, "batch_runs", ["feed_id", "batch_hour"],
                                 ["requested_at", "request_id"])


def batch_etl(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every batch request run end to end, one summary row each."""
    slot_files, file_lines, requests = _tables(spark, data_dir, "slot_files", "file_lines",
                                               "batch_requests")
    run = target or new_run_dir(spark, "batch_etl")
    return jobs.batch_etl(requests, slot_files, file_lines, f"{run}/raw", f"{run}/parquet",
                          f"{run}/warehouse")


def stream_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station id: rows in the delivered files against records on the stream."""
    slot_files, file_lines, stream = _tables(spark, data_dir, "slot_files", "file_lines",
                                             "stream_records")
    return reconcile.stream_file_reconciliation(csv_lines.csv_scan(slot_files, file_lines), stream)


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered '.csv' file: its records on the stream and how long they took."""
    return publication.publication_delay(*_tables(spark, data_dir, "slot_files", "publish_log", "stream_records"))


def repeated_stream_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payloads sent more than once under the same key (retries, or a
    station resent unchanged), with their copies and arrival spread."""
    (stream,) = _tables(spark, data_dir, "stream_records")
    return reconcile.repeated_stream_payloads(stream)


# --- streams ---------------------------------------------------------------------

def stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stream record's payload decoded into typed station fields."""
    (stream,) = _tables(spark, data_dir, "stream_records")
    return decode.stream_decode(stream)


def stream_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records that cannot feed the metrics, written to their own table."""
    (stream,) = _tables(spark, data_dir, "stream_records")
    bad = decode.stream_bad_records(stream)
    target = f"{new_run_dir(spark, 'stream_bad_records')}/quarantine"
    bad.write.parquet(target)
    return spark.read.schema(bad.schema).parquet(target)


def _record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record table as a stream: its folder when it is a folder of files,
    else the data folder filtered to that one file."""
    use_utc(spark)
    path = table_path(data_dir, "stream_records")
    files = spark.read.parquet(path).inputFiles()
    name = path.rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return stream_metrics_mod.read_record_stream(spark, path.rsplit("/", 1)[0], name)
    return stream_metrics_mod.read_record_stream(spark, path)


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running elevation metrics over the record stream, read to the end."""
    run = new_run_dir(spark, "stream_metrics")
    query = stream_metrics_mod.run_stream_metrics(_record_stream(spark, data_dir),
                                                  f"{run}/results", f"{run}/checkpoint")
    query.awaitTermination()
    return stream_metrics_mod.read_stream_metrics(spark, f"{run}/results")


def stream_metrics_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running elevation metrics per partition key, read to the end."""
    run = new_run_dir(spark, "stream_metrics_by_key")
    query = stream_metrics_mod.run_stream_metrics(_record_stream(spark, data_dir),
                                                  f"{run}/results", f"{run}/checkpoint",
                                                  by_key=True)
    query.awaitTermination()
    return stream_metrics_mod.read_stream_metrics(spark, f"{run}/results", by_key=True)


def stream_archive(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The record stream archived, unusable records quarantined, and a report per arrival hour."""
    run = target or new_run_dir(spark, "stream_archive")
    query = archive.run_stream_archive(_record_stream(spark, data_dir), f"{run}/archive",
                                       f"{run}/quarantine", f"{run}/checkpoint")
    query.awaitTermination()
    return archive.archive_report(archive.read_archive(spark, f"{run}/archive"),
                                  archive.read_quarantine(spark, f"{run}/quarantine"))


def stream_without_retries(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The record stream without the copies that producers sent again."""
    run = target or new_run_dir(spark, "stream_without_retries")
    query = retries.run_without_retries(_record_stream(spark, data_dir), f"{run}/records", f"{run}/checkpoint")
    query.awaitTermination()
    return retries.read_without_retries(spark, f"{run}/records")


def station_sessions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each station's periods of uninterrupted reporting on the record stream."""
    run = target or new_run_dir(spark, "station_sessions")
    query = sessions.run_station_sessions(_record_stream(spark, data_dir), f"{run}/summaries",
                                          f"{run}/checkpoint")
    query.awaitTermination()
    return sessions.read_station_sessions(spark, f"{run}/summaries")


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station rows of the current landing '.csv' files published as records.

    Their lines are first written to a folder, which is then read as a stream of
    files; the published records are read back from the sink.
    """
    slot_files, file_lines = _tables(spark, data_dir, "slot_files", "file_lines")
    run = new_run_dir(spark, "stream_publish")
    csv_lines.current_csv_lines(slot_files, file_lines).write.parquet(f"{run}/lines")
    query = publish.publish_stream(publish.read_line_stream(spark, f"{run}/lines"),
                                   f"{run}/records", f"{run}/checkpoint")
    query.awaitTermination()
    return publish.read_published(spark, f"{run}/records")

