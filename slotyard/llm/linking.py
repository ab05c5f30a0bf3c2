"""Links between close items that share buckets, and the classes that links form.

Comparing all pairs of a bucket takes the square of its size, and most of it is
wasted: once two items are in one class, comparing them changes nothing. So each
member is first compared with one pivot of its bucket, the one that shares buckets
with most others. Of a text and its many edited copies that is the text itself or
one close to it, so most of what belongs together is joined. Buckets that still hold several classes then go to an exact
search for the pairs that are left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotyard.llm.storage import stored


def shared_buckets(members: DataFrame) -> DataFrame:
    """Rows (bucket, id, size) of the buckets that several of ``members``, rows (bucket, id), are in."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return stored(members.join(sizes, "bucket"), "bucket_members")


def linked_classes(shared: DataFrame, close: Callable[[DataFrame], DataFrame],
                   candidates: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows (id, class_id) for every id that is close to another one.

    ``shared`` comes from ``shared_buckets``. ``close`` takes distinct pairs (a, b)
    and returns those that are close enough. ``candidates`` takes rows (bucket,
    id, class_id) of buckets with several classes and returns pairs (one, other) that
    include every close pair of different classes among them.
    """
    met = shared.groupBy("id").agg(F.sum("size").alias("met"))
    pivots = (shared.join(met, "id").groupBy("bucket")
              .agg(F.max_by("id", F.struct("met", "id")).alias("pivot")))
    found = _links(shared.join(pivots, "bucket").where("id <> pivot").select(
        F.col("pivot").alias("one"), F.col("id").alias("other")), close)
    classed = shared.select("bucket", "id").join(classes(found), "id", "left").select(
        "bucket", "id", F.coalesce("class_id", "id").alias("class_id"))
    mixed = classed.groupBy("bucket").agg(F.min("class_id").alias("least"),
                                          F.max("class_id").alias("most")).where("least < most")
    rest = stored(classed.join(mixed.select("bucket"), "bucket"), "mixed_buckets")
    return classes(found.unionByName(_links(candidates(rest), close)))


def _links(pairs: DataFrame, close: Callable[[DataFrame], DataFrame]) -> DataFrame:
    ordered = pairs.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"))
    return stored(close(stored(ordered.distinct(), "pairs")).select("a", "b"), "links")


def classes(links: DataFrame) -> DataFrame:
    """Rows (id, class_id) for every id in a link: the smallest id it is connected with.

    Every round moves each node to its smallest neighbour and each link with
    its ends, until no link is left between different nodes. Minima are taken
    before rows are shuffled, so a node with very many links is no burden.
    """
    ends = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    found = ends.withColumn("class_id", F.col("id"))
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        moves = stored(both.groupBy("a").agg(F.min("b").alias("least")).select(
            "a", F.least("a", "least").alias("to")), "moves")
        found = stored(found.join(moves, found["class_id"] == moves["a"], "left").select(
            "id", F.coalesce("to", "class_id").alias("class_id")), "classes")
        of_b = moves.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        moved = links.join(moves, "a").join(of_b, "b").where(F.col("to") != F.col("b_to"))
        links = stored(moved.select(F.least("to", "b_to").alias("a"),
                                    F.greatest("to", "b_to").alias("b")).distinct(), "links")
    return found
