"""Document fingerprints by winnowing.

Words are hashed once and every run of ``GRAM_WORDS`` of them gives a k-gram
hash. Of each ``WINDOW`` consecutive k-grams the smallest is chosen, the
rightmost of equal ones, and kept with its position. Two texts that share a
passage of ``GRAM_WORDS + WINDOW - 1`` words therefore share a fingerprint hash,
and no passage shorter than ``GRAM_WORDS`` words counts as shared.

A text with fewer words than a k-gram has one for all its words; NULL, empty
and blank texts have an empty fingerprint. White space only separates words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"
GRAM_WORDS = 5
WINDOW = 16

# A string has fewer than 2^30 words, so a position takes the last 30 bits.
_POSITION_BITS = 30
_LAST_POSITION = (1 << _POSITION_BITS) - 1


def fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with an array of (hash, position) of the chosen k-grams of a text column, by position.

    Windows compare the first 34 bits of a hash followed by the reversed
    position, so that of equal hashes the rightmost is smallest.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), _SPACE), "")
    h, g, v = f"_{name}_words", f"_{name}_grams", f"_{name}_least"
    n = F.size(h)
    gram = lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(GRAM_WORDS)])
    order = lambda x, i: (x.bitwiseAND(F.lit(~_LAST_POSITION))
                          .bitwiseOR(F.lit(_LAST_POSITION) - i))
    rows = (docs.withColumn(h, F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn(g, F.when(n > 0, F.transform(
                F.sequence(F.lit(0), F.greatest(n - GRAM_WORDS, F.lit(0))), gram))
                .otherwise(F.array().cast("array<bigint>")))
            .withColumn(v, F.transform(g, order)))
    span = 1
    while span < WINDOW:
        # The least of 2, 4, 8, ... places from each one on; places after the end count for nothing.
        step = min(span, WINDOW - span)
        rows = rows.withColumn(v, F.transform(v, lambda x, i: F.least(x, F.get(v, i + step))))
        span += step
    full = F.slice(v, 1, F.greatest(F.size(g) - WINDOW + 1, F.lit(1)))
    position = lambda x: (F.lit(_LAST_POSITION) - x.bitwiseAND(F.lit(_LAST_POSITION))).cast("int")
    chosen = F.transform(F.array_distinct(full), lambda x: F.struct(
        F.get(g, position(x)).alias("hash"), position(x).alias("position")))
    return rows.withColumn(name, chosen).drop(h, g, v)


def as_text(prints: Column) -> Column:
    """A fingerprint as ``hash@position`` entries, separated by spaces."""
    return F.array_join(F.transform(prints, lambda p: F.concat(
        p["hash"].cast("string"), F.lit("@"), p["position"].cast("string"))), " ")


def likeness(one: Column, other: Column) -> Column:
    """Shared hashes of two fingerprints over all their hashes; 1 for two empty ones."""
    a, b = one["hash"], other["hash"]
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)
