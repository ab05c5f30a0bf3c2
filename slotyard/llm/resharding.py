"""Minimum-cost-flow resharding.

Rows lie in old shards; new shards have capacities in bytes. A flow from old to
new shards decides how many bytes go where: staying costs nothing, moving costs
one per byte, and the flow of least cost moves the fewest bytes. Whole blocks of
rows (``BLOCKS`` hashed from the row's id in each old shard) carry it out, and
only files of shards that change are written again.

The driver sees one number per block, at most ``BLOCKS`` times the number of old
shards, and the flow has one node per shard.

A row's size is its text in UTF-8 plus one byte; NULL texts count as empty.
NULL old shards are a shard like any other.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 512


def row_size() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def cheapest_flow(supply: dict, capacity: dict, cost) -> dict[tuple, int]:
    """How much goes from each old to each new shard, at the least total cost.

    Successive shortest paths: each round sends all it can along the cheapest
    way from an old shard with supply to a new one with room, which may take
    back earlier flow. Total capacity must cover total supply.
    """
    flow: dict[tuple, int] = defaultdict(int)
    supply, room = dict(supply), dict(capacity)
    while any(supply.values()):
        # Bellman-Ford from all old shards with supply; a step back undoes flow and its cost.
        best = {("old", i): (0, None) for i, left in supply.items() if left}
        changed = True
        while changed:
            changed = False
            for i in supply:
                for j in capacity:
                    for a, b, price in ((("old", i), ("new", j), cost(i, j)),
                                        (("new", j), ("old", i), -cost(i, j))):
                        if a not in best or a[0] == "new" and not flow[i, j]:
                            continue
                        total = best[a][0] + price
                        if b not in best or total < best[b][0]:
                            best[b], changed = (total, a), True
        target = min((("new", j) for j in capacity if room[j] and ("new", j) in best),
                     key=lambda node: best[node][0])
        path = [target]
        while best[path[-1]][1]:
            path.append(best[path[-1]][1])
        steps = list(zip(path[1:], path, strict=False))
        back = [flow[b[1], a[1]] for a, b in steps if a[0] == "new"]
        amount = min(supply[path[-1][1]], room[target[1]], *back)
        for a, b in steps:
            flow[(a[1], b[1]) if a[0] == "old" else (b[1], a[1])] += amount if a[0] == "old" else -amount
        supply[path[-1][1]] -= amount
        room[target[1]] -= amount
    return {arc: amount for arc, amount in flow.items() if amount}


def assign_blocks(blocks: dict[tuple, int], capacity: dict[int, int],
                  stays: dict) -> dict[tuple, int]:
    """The new shard of each block (old shard, number), following the flow of least cost.

    ``stays`` names the new shard that takes over an old one's files. Large
    blocks go first, each to the new shard that is owed most; what blocks are too
    coarse for is evened out over all shards.
    """
    supply: dict = defaultdict(int)
    for (old, _), size in blocks.items():
        supply[old] += size
    flow = cheapest_flow(supply, capacity, lambda old, new: int(stays.get(old) != new))
    owed = {old: {new: flow.get((old, new), 0) for new in capacity} for old in supply}
    filled = dict.fromkeys(capacity, 0)
    chosen = {}
    for (old, number), size in sorted(blocks.items(), key=lambda b: (-b[1], str(b[0]))):
        # Prefer what the flow says; never overfill a shard while another has room.
        fits = [n for n in capacity if owed[old][n] > 0 and filled[n] + size <= capacity[n]]
        new = (max(fits, key=lambda n: (owed[old][n], -n)) if fits
               else min(capacity, key=lambda n: (filled[n] - capacity[n], n)))
        chosen[old, number] = new
        owed[old][new] -= size
        filled[new] += size
    return chosen


def block_of() -> Column:
    """The block of a row within its old shard."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")


def plan(docs: DataFrame, old_shard: str, shards: int) -> DataFrame:
    """Rows (old, block, shard, first_slot, rewritten): where each block goes.

    New shards have equal capacities. The largest old shards keep their files
    as new shards 0, 1, 2 and so on. ``rewritten`` is false for shards that
    neither gain nor lose a block.
    """
    blocks = (docs.select(F.col(old_shard).alias("old"), block_of().alias("block"), row_size().alias("size"))
              .groupBy("old", "block").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
              .collect())
    by_old: dict = defaultdict(int)
    for row in blocks:
        by_old[row["old"]] += row["size"]
    largest = sorted(by_old, key=lambda old: (-by_old[old], str(old)))[:shards]
    stays = {old: new for new, old in enumerate(largest)}
    capacity = dict.fromkeys(range(shards), -(-sum(by_old.values()) // shards))
    chosen = assign_blocks({(r["old"], r["block"]): r["size"] for r in blocks}, capacity, stays)
    changed = {shard for (old, _), new in chosen.items() if stays.get(old) != new
               for shard in (new, stays.get(old))}
    slots, rows = dict.fromkeys(capacity, 0), []
    for row in sorted(blocks, key=lambda r: (str(r["old"]), r["block"])):
        shard = chosen[row["old"], row["block"]]
        rows.append((row["old"], row["block"], shard, slots[shard], shard in changed))
        slots[shard] += row["rows"]
    kind = docs.schema[old_shard].dataType.simpleString()
    return docs.sparkSession.createDataFrame(
        rows, f"old {kind}, block int, shard int, first_slot long, rewritten boolean")


def reshard(docs: DataFrame, old_shard: str, shards: int, path: str) -> DataFrame:
    """Writes the rows of all changed shards to ``path/shard=N`` and tells where every row lies.

    Returns doc_id, size, text_crc32, shard and slot, the row's place in its
    shard. Rows of changed shards are read back from their new files; the others
    stay where they are. ``path`` must be a new folder.
    """
    moves = plan(docs, old_shard, shards)
    # The plan is as small as what the driver has just held.
    placed = docs.select("doc_id", "text", F.col(old_shard).alias("old"), block_of().alias("block"))
    placed = placed.alias("p").join(
        F.broadcast(moves.alias("m")),
        F.col("p.old").eqNullSafe(F.col("m.old")) & (F.col("p.block") == F.col("m.block"))
    ).select("p.*", "shard", "first_slot", "rewritten")
    # Rebalancing gives each shard files of an even size, however many rows it has.
    (placed.where("rewritten").drop("rewritten").hint("rebalance", "shard")
     .write.partitionBy("shard").parquet(path))
    schema = placed.drop("rewritten").schema
    files = docs.sparkSession.read.schema(schema).parquet(path)
    rows = files.unionByName(placed.where("not rewritten").drop("rewritten")).select(
        "doc_id", "old", "block", "shard", "first_slot", row_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    in_block = Window.partitionBy("old", "block").orderBy("doc_id", "text_crc32", "size")
    return rows.select("doc_id", "size", "text_crc32", "shard",
                       (F.col("first_slot") + F.row_number().over(in_block) - 1).alias("slot"))
