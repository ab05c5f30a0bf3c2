"""slotyard: Spark jobs for station-list deliveries.

Monitoring networks ("feeds") drop one CSV file of stations per ten-minute slot
into a landing directory. slotyard turns those deliveries into analytics with
plain DataFrame and Structured Streaming code:

* ``functions``  column expressions: slot names, strict number typing, JSON.
* ``sources``    table readers, the line-based CSV scan, and the sinks
                 (Parquet, JSON Lines, warehouse tables, raw zone).
* ``operators``  delivery state, slot calendars, completeness, backfill,
                 metrics and data-quality reports.
* ``plans``      composite jobs: metrics, conversion, ingest and batch ETL.
* ``streaming``  record publishing, decoding and running metrics.
* ``entrypoints`` one ``(spark, data_dir)`` function per report or job.
"""

__version__ = "0.1.0"
