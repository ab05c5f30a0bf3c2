"""Reconciling the record stream with the delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotyard.streaming.decode import decode_records


def stream_file_reconciliation(rows: DataFrame, records: DataFrame) -> DataFrame:
    """Per station id: rows with that id in the delivered files, and stream
    records whose payload decodes to that id.

    Both sides are counted per id before they meet (partial aggregation, so
    a station holding a large share of the rows is combined on the map side),
    and the counts are joined with a full outer join. ``difference`` is stream
    records minus file rows: negative when rows were not published, positive
    when records were sent again.
    """
    in_files = (rows.where(F.col("id").isNotNull()).groupBy("id")
                .agg(F.count(F.lit(1)).alias("file_rows")))
    on_stream = (decode_records(records, ("record_seq",), (("id", "integer"),))
                 .where(F.col("id").isNotNull()).groupBy("id")
                 .agg(F.count(F.lit(1)).alias("stream_records")))
    file_rows = F.coalesce(F.col("file_rows"), F.lit(0)).cast("bigint")
    stream_records = F.coalesce(F.col("stream_records"), F.lit(0)).cast("bigint")
    return (in_files.join(on_stream, "id", "full_outer")
            .select("id", file_rows.alias("file_rows"), stream_records.alias("stream_records"),
                    (stream_records - file_rows).alias("difference")))


def repeated_stream_payloads(records: DataFrame) -> DataFrame:
    """Payloads sent more than once under the same partition key: a producer's
    retries, or a station sent again unchanged in a later delivery.

    One row per ``(partition_key, data)`` seen more than once: ``copies``, the
    first record's ``record_seq``, the first and last arrival, and the spread
    between them in seconds. Payloads are first counted by an eight-byte hash
    per key, so only likely repeats carry their text through the shuffle; the
    exact grouping then runs on those alone. Both steps combine on the map
    side, so a payload repeated very often never meets in one task whole.
    """
    hashed = records.withColumn("_hash", F.xxhash64("data"))
    candidates = (hashed.groupBy("partition_key", "_hash").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") > 1).select("partition_key", "_hash"))
    first = F.min(F.struct("record_seq", "arrived_at"))
    return (hashed.join(candidates, ["partition_key", "_hash"], "left_semi")
            .groupBy("partition_key", "data")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"),
                 F.min("arrived_at").alias("first_arrived_at"),
                 F.max("arrived_at").alias("last_arrived_at"))
            .where(F.col("copies") > 1)
            .select("partition_key", "data", "copies",
                    F.col("_first.record_seq").alias("first_record_seq"),
                    "first_arrived_at", "last_arrived_at",
                    ((F.unix_micros("last_arrived_at") - F.unix_micros("first_arrived_at"))
                     / F.lit(1_000_000.0)).alias("spread_seconds")))
