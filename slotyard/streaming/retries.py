"""The record stream without the copies that producers send again.

Equal records, by arrival, form a series: the first is kept, and so is each one that
arrives more than ``within`` after the last kept one; the others are retries of it. A
record may be read long after it arrived and can then change what comes after it. So the
stream remembers, per distinct record, the arrivals that a late one can still affect, and
publishes a verdict again whenever it changes. What is older than the stream keeps its
records shrinks to the last kept arrival, and goes once nothing can be its retry.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from slotyard.streaming.metrics import snapshot_writer
from slotyard.streaming.sessions import LATE_BY

RETRY_MINUTES = 10

# Arrivals in order, as microseconds and sequence numbers; ``settled`` is the number of retries of
# the first one that are older than what follows it, or -1 if the first is not settled.
STATE = "arrived array<bigint>, record_seq array<bigint>, settled bigint"
VERDICTS = "record_seq bigint, partition_key string, arrived_at timestamp, data string, retries bigint"


def verdicts(arrivals: list[tuple[int, int]], settled: int, within: int) -> dict[tuple[int, int], int]:
    """Each kept arrival with the number of its retries."""
    found: dict[tuple[int, int], int] = {}
    last = None
    for arrival in arrivals:
        if last is None:
            last = arrival
            found[last] = max(settled, 0)
        elif arrival[0] - last[0] > within:
            last = arrival
            found[last] = 0
        else:
            found[last] += 1
    return found


def _follow(within: int):
    def follow(key: tuple, blocks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known, settled = [], -1
        if state.exists:
            arrived, seqs, settled = state.get
            known = list(zip(arrived, seqs, strict=True))
        before = verdicts(known, settled, within)
        new = [pair for block in blocks for pair in zip(
            block["micros"].tolist(), block["record_seq"].tolist(), strict=True)]
        arrivals = known[:settled >= 0] + sorted(known[settled >= 0:] + new)
        after = verdicts(arrivals, settled, within)
        # A record that was kept and now is a retry is withdrawn: it comes without a number.
        changed = {a: n for a, n in after.items() if before.get(a) != n} | {
            a: None for a in before if a not in after}
        bound = state.getCurrentWatermarkMs() * 1000
        old = [a for a in after if a[0] < bound]
        if old:
            # What came before the last kept one can change no more, nor can its retries until now.
            kept = [a for a in arrivals if a > old[-1] and a[0] >= bound]
            settled = sum(1 for a in arrivals if a > old[-1] and a[0] < bound) + (
                max(settled, 0) if old[-1] == arrivals[0] else 0)
            arrivals = [old[-1], *kept]
        state.update(([a for a, _ in arrivals], [seq for _, seq in arrivals], settled))
        state.setTimeoutTimestamp(max(arrivals[-1][0] + within, bound) // 1000 + 1)
        yield pd.DataFrame({
            "record_seq": [seq for _, seq in changed], "partition_key": key[0],
            "arrived_at": pd.to_datetime([at for at, _ in changed], unit="us"), "data": key[1],
            "retries": pd.array(list(changed.values()), "Int64")})
    return follow


def run_without_retries(records: DataFrame, output: str, checkpoint: str,
                        retry_minutes: int = RETRY_MINUTES, available_now: bool = True):
    """Start passing on a record stream without retries; returns the StreamingQuery."""
    late = records.withWatermark("arrived_at", LATE_BY).select(
        "partition_key", "data", "arrived_at", "record_seq", F.unix_micros("arrived_at").alias("micros"))
    found = late.groupBy("partition_key", "data").applyInPandasWithState(
        _follow(retry_minutes * 60_000_000), VERDICTS, STATE, "update", GroupStateTimeout.EventTimeTimeout)
    writer = (found.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(snapshot_writer(output)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_without_retries(spark: SparkSession, output: str) -> DataFrame:
    """The kept records so far, each with the number of its ``retries``."""
    columns = ("partition_key", "arrived_at", "data", "retries")
    latest = F.max_by(F.struct(*columns), "batch_id").alias("latest")
    return (spark.read.parquet(output).groupBy("record_seq").agg(latest)
            .select("record_seq", "latest.*").where("retries IS NOT NULL"))
