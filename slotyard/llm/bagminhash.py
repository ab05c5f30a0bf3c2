"""Near duplicates by weighted MinHash over bags of word shingles.

A text is the multiset of its runs of ``SHINGLE_WORDS`` words. The likeness of
two texts is the weighted Jaccard measure: the overlap of the multisets over
their union, with repetitions.

The signature is that of BagMinHash. Every shingle has Poisson processes, one
for each octave of its weight: counts 1, 2, 3 to 4, 5 to 8 and so on. A point has a time, a height
within its octave and a place in the signature, all hashed from the shingle,
and exists for a text if the text has the shingle more often than the height.
Each place keeps the earliest point. Equal places then have the probability of
the weighted Jaccard measure, and a shingle that occurs a thousand times costs
eleven processes, not a thousand. Points are made in order of time up to a
bound that nearly always fills the signature; texts left with a gap get a later bound.

Bands of ``BAND_PLACES`` places are buckets. Members of a bucket are compared
with its first one by their full multisets, and linked from ``LEAST_LIKENESS`` on.
Texts in buckets that still hold several classes go through an exact join: two
texts that alike share one of their rarest shingles (see ``rare_pairs``).

Equal texts share one representative before any comparison. NULL counts as
empty; texts without words are alike only if equal.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from slotyard.llm.linking import linked_classes, shared_buckets
from slotyard.llm.storage import numbered, stored

SHINGLE_WORDS = 5
LEAST_LIKENESS = 0.8
# Texts with a likeness of 0.8 meet in at least one of 20 bands of 4 places with a probability
# of 0.99997.
BANDS, BAND_PLACES = 20, 4
PLACES = BANDS * BAND_PLACES

_BLOCK_CHARS = 4_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each one given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    """Values above 0 and up to 1."""
    return ((x >> np.uint64(11)).astype("f8") + 1) / (1 << 53)


def shingle_bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle hash and count of every distinct shingle of every text."""
    words = [text.split() for text in texts]
    sizes = np.fromiter(map(len, words), "i8", len(words))
    flat = np.array([w for text in words for w in text] + [""] * SHINGLE_WORDS, object)
    hashes = pd.util.hash_array(flat, categorize=False)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text_of))
    total = np.zeros(len(text_of), "u8")
    for k in range(SHINGLE_WORDS):
        # Words after the end of a text count as absent.
        word = np.where(left > k, hashes[k:k + len(text_of)], np.uint64(0))
        total = _mix(total * np.uint64(0x9E3779B97F4A7C15) + word)
    whole = (left >= SHINGLE_WORDS) | (left == np.repeat(sizes, sizes))
    text_of, total = text_of[whole], total[whole]
    order = np.lexsort((total, text_of))
    text_of, total = text_of[order], total[order]
    first = np.flatnonzero(np.append(True, (np.diff(total) != 0) | (np.diff(text_of) != 0))
                           if len(total) else np.zeros(0, bool))
    return text_of[first], total[first], np.diff(np.append(first, len(total)))


def signatures(texts: list[str]) -> np.ndarray:
    """A row of ``PLACES`` 64-bit values for each text; all zero for a text without words."""
    text_of, shingle, count = shingle_bags(texts)
    octaves = np.ceil(np.log2(np.maximum(count, 1))).astype("i8") + 1
    item = np.repeat(np.arange(len(count)), octaves)
    octave = np.arange(len(item)) - np.repeat(np.cumsum(octaves) - octaves, octaves)
    low = np.where(octave > 0, 2.0 ** (octave - 1), 0.0)
    width = np.maximum(low, 1.0)
    seed = _mix(shingle[item] + np.uint64(0xD1B54A32D192ED03) * octave.astype("u8"))
    text_of, count = text_of[item], count[item]
    weight = np.bincount(text_of, np.minimum(count - low, width), len(texts))
    earliest = np.full((len(texts), PLACES), np.inf)
    bound = (np.log(PLACES) + 5) / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        own = np.flatnonzero(todo[text_of])
        time, step = np.zeros(len(own)), 0
        while len(own):
            step += 1
            point = _mix(seed[own] + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
            time = time - np.log(_unit(point)) / (width[own] * PLACES)
            alive = time <= bound[text_of[own]]
            own, time, point = own[alive], time[alive], _mix(point[alive])
            place = (point % np.uint64(PLACES)).astype("i8")
            height = low[own] + width[own] * _unit(_mix(point))
            there = (height <= count[own]) | (low[own] == 0)
            np.minimum.at(earliest.reshape(-1), (text_of[own] * PLACES + place)[there], time[there])
        todo &= np.isinf(earliest).any(axis=1)
        bound[todo] *= 2
    return np.where(np.isinf(earliest), 0.0, earliest).view("u8")


def band_buckets(texts: list[str]) -> np.ndarray:
    """The bucket of each band of each text."""
    places = signatures(texts).reshape(len(texts), BANDS, BAND_PLACES)
    bucket = np.tile(np.arange(BANDS, dtype="u8"), (len(texts), 1))
    for k in range(BAND_PLACES):
        bucket = _mix(bucket * np.uint64(0x9E3779B97F4A7C15) + places[:, :, k])
    return bucket.view("i8")


def _blocks(texts: pd.Series) -> Iterator[list[str]]:
    block, chars = [], 0
    for text in texts:
        block.append(text or "")
        chars += len(text or "")
        if chars >= _BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


@F.pandas_udf(ArrayType(LongType()))
def buckets_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        rows = [row for block in _blocks(texts) for row in band_buckets(block)]
        yield pd.Series(rows, dtype=object)


def likeness(one: str, other: str) -> float:
    """Weighted Jaccard measure of the shingles of two texts."""
    bags = []
    for words in (one.split(), other.split()):
        runs = zip(*[words[k:] for k in range(SHINGLE_WORDS)], strict=False)
        bags.append(Counter(runs) or Counter([tuple(words)] if words else []))
    small, large = sorted(bags, key=len)
    shared = sum(min(n, large[s]) for s, n in small.items() if s in large)
    union = small.total() + large.total() - shared
    return shared / union if union else float(one == other)


@F.pandas_udf(DoubleType())
def likeness_of(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([likeness(a or "", b or "") for a, b in zip(one, other, strict=True)],
                     dtype="f8")


@F.pandas_udf(ArrayType(LongType()))
def elements_of(texts: pd.Series) -> pd.Series:
    """The multiset of shingles as a set: each repetition is an element of its own."""
    found = []
    for text in texts:
        _, shingle, count = shingle_bags([text or ""])
        item = np.repeat(np.arange(len(count)), count)
        turn = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        found.append(_mix(shingle[item] + turn.astype("u8") * np.uint64(0xD1B54A32D192ED03)).view("i8"))
    return pd.Series(found, dtype=object)


def rare_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (one, other) of different classes that may be alike; misses none that are.

    ``texts`` has rows (id, class_id, text). With the elements of every text in
    one order, rarest first, two texts of likeness t share an element among the
    first (1-t)/(1+t) of the smaller and the first 1-t of the larger text, with
    enough elements left from there on to overlap as much as they must.
    Copies of one text that each differ too much have their own changes there, so
    even thousands of them give few pairs.
    """
    t = LEAST_LIKENESS
    sets = stored(texts.select("id", "class_id", elements_of("text").alias("elements")), "elements")
    single = sets.select("id", F.explode("elements").alias("element"))
    common = single.groupBy("element").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Elements of one text only come before all others and lead to no pair.
    ranked = (single.join(common, "element").groupBy("id")
              .agg(F.array_sort(F.collect_list(F.struct("n", "element"))).alias("common")))
    sized = stored(sets.select("id", "class_id", F.size("elements").alias("size")).join(ranked, "id"),
                   "ranked_elements")

    def first(share: float) -> DataFrame:
        places = F.floor(F.col("size") * share + 1e-9).cast("int") + 1
        alone = F.col("size") - F.size("common")
        taken = F.slice("common", F.lit(1), F.greatest(places - alone, F.lit(0)))
        return (sized.select("id", "class_id", "size", alone.alias("alone"),
                             F.posexplode(taken["element"]).alias("at", "element"))
                .withColumn("left", F.col("size") - F.col("alone") - F.col("at")))

    small, large = first((1 - t) / (1 + t)).alias("s"), first(1 - t).alias("l")
    return small.join(large, (F.col("s.element") == F.col("l.element"))
                      & (F.col("s.class_id") != F.col("l.class_id"))
                      & (F.col("s.size") <= F.col("l.size"))
                      & (F.least("s.left", "l.left") >= t / (1 + t)
                         * (F.col("s.size") + F.col("l.size")) - 1e-6)
                      ).select(F.col("s.id").alias("one"), F.col("l.id").alias("other"))


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows (id, text) of ``texts`` that ``ids`` names, once each, in a table of their own.

    The ids are written first. So the planner knows how few they are, and sends them to the texts
    where it can instead of shuffling all texts.
    """
    return stored(texts.join(stored(ids.distinct(), "shared_ids"), "id", "left_semi"), "shared_texts")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Rows (row, doc_id, class_id, copy_of, is_first): texts alike, directly or through others, share a class.

    ``class_id`` is the smallest ``doc_id`` of the class, ``copy_of`` the smallest with
    exactly the same text; both are NULL only where no member has an id. ``row`` is the number that
    ``numbered`` gives, and ``is_first`` marks one row of each class: that of the smallest id, and
    of repeated ids the first. So repeated and NULL ids are rows like any other.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = numbered(docs)
    hashed = stored(docs.select("row", "doc_id", F.xxhash64(text).alias("key"),
                                F.xxhash64(F.lit(1), text).alias("key2"),
                                buckets_of(text).alias("buckets")), "signatures")
    # Rows without an id come last.
    smallest = lambda row, doc_id: F.min(F.struct(F.col(doc_id).isNull().alias("none"), doc_id, row))
    first = hashed.groupBy("key", "key2").agg(smallest("row", "doc_id").alias("first"))
    copies = stored(hashed.select("row", "doc_id", "key", "key2").join(first, ["key", "key2"])
                    .select("row", "doc_id", F.col("first.row").alias("copy_row"),
                            F.col("first.doc_id").alias("copy_of")), "copies")
    members = (hashed.drop("doc_id").join(copies.where("row = copy_row"), "row")
               .select(F.explode("buckets").alias("bucket"), F.col("row").alias("id")))
    shared = shared_buckets(members)
    texts = texts_of(docs.select(F.col("row").alias("id"), "text"), shared.select("id"))

    def close(pairs: DataFrame) -> DataFrame:
        one = texts.select(F.col("id").alias("a"), F.col("text").alias("a_text"))
        other = texts.select(F.col("id").alias("b"), F.col("text").alias("b_text"))
        return pairs.join(one, "a").join(other, "b").where(
            likeness_of("a_text", "b_text") >= LEAST_LIKENESS)

    def candidates(rest: DataFrame) -> DataFrame:
        return rare_pairs(texts.join(rest.select("id", "class_id").distinct(), "id"))

    found = linked_classes(shared, close, candidates).select(
        F.col("id").alias("copy_row"), F.col("class_id").alias("class_row"))
    classed = stored(copies.where("row = copy_row").join(found, "copy_row", "left").select(
        "copy_row", "copy_of", F.coalesce("class_row", "copy_row").alias("class_row")), "text_classes")
    heads = classed.groupBy("class_row").agg(smallest("copy_row", "copy_of").alias("head"))
    of_text = classed.join(heads, "class_row").select("copy_row", "head")
    return copies.join(of_text, "copy_row").select(
        "row", "doc_id", F.col("head.copy_of").alias("class_id"), "copy_of",
        (F.col("row") == F.col("head.copy_row")).alias("is_first"))
