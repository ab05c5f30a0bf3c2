"""Short codes for vectors: each part of a vector becomes the number of the nearest entry in a codebook.

Vectors are cut into ``parts`` equal parts, each with a codebook of its own. The
codebooks start as the vectors of least id; each round of training assigns all vectors and
moves every entry to the mean of what it was given. All numbers are integers, so
results do not depend on how rows are spread over tasks.

The nearest entry is found by Orchard's search. Every entry has a list of the others
by distance. A search goes through the list of the best entry so far, jumps to the
list of any better one, skips entries it has seen, and stops at those that are more
than twice as far from the best entry as the vector is: by the triangle inequality they and
all after them are farther from the vector.

Vectors that are NULL or hold NULLs or non-finite numbers are left out, and so are those of
another length than the vector of least id. Components are clipped at 2^26 / ``SCALE``
on either side, so that sums of squares stay exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector can be coded, with its components as integers."""
    x = F.col(column)
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    scaled = F.transform(x, lambda v: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(v.cast("double") * SCALE))).cast("int"))
    return vectors.where(x.isNotNull() & ~odd).withColumn(column, scaled)


def nearest_entries(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest entry of ``book``, the first of equally near ones, and the squared distance."""
    between = ((book[:, None] - book[None]) ** 2).sum(2)
    lists = between.argsort(1, kind="stable")
    apart = np.take_along_axis(between, lists, 1)
    best = np.zeros(len(rows), int)
    distance = ((rows - book[0]) ** 2).sum(1)
    seen = np.zeros((len(rows), len(book)), bool)
    seen[:, 0] = True
    place = np.zeros(len(rows), int)
    searching = np.arange(len(rows))
    while len(searching):
        own, at = best[searching], place[searching]
        # Squares: twice the distance is four times its square.
        near = apart[own, at] <= 4 * distance[searching]
        searching, entry = searching[near], lists[own, at][near]
        place[searching] += 1
        new = ~seen[searching, entry]
        row, entry = searching[new], entry[new]
        seen[row, entry] = True
        found = ((rows[row] - book[entry]) ** 2).sum(1)
        better = (found < distance[row]) | ((found == distance[row]) & (entry < best[row]))
        row = row[better]
        best[row], distance[row], place[row] = entry[better], found[better], 0
        searching = searching[place[searching] < len(book)]
    return best, distance


def _cut(vectors: pd.Series, parts: int) -> np.ndarray:
    """An array of parts by vectors by components."""
    whole = np.stack(vectors.to_numpy()).astype(np.int64)
    return whole.reshape(len(whole), parts, -1).swapaxes(0, 1)


def start_books(vectors: DataFrame, column: str, id_column: str, parts: int, entries: int) -> np.ndarray:
    """Codebooks of the vectors with the least ids, which number ``entries`` at most."""
    first = (vectors.orderBy(F.col(id_column).asc_nulls_last(), column).limit(entries)
             .select(column).collect())
    same = [row[0] for row in first if len(row[0]) == len(first[0][0])]
    if not same:
        return np.zeros((parts, 0, 0), np.int64)
    if len(same[0]) % parts:
        raise ValueError(f"vectors of {len(same[0])} components cannot be cut into {parts} equal parts")
    return _cut(pd.Series(same), parts)


def improved(vectors: DataFrame, column: str, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.shape

    def sums(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One row for each entry leaves a task, however many vectors it reads.
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for block in blocks:
            for total, book, rows in zip(totals, books, _cut(block[column], parts), strict=True):
                code, _ = nearest_entries(rows, book)
                np.add.at(total, code, np.pad(rows, ((0, 0), (0, 1)), constant_values=1))
        yield pd.DataFrame({"entry": np.arange(parts * entries),
                            "totals": list(totals.reshape(parts * entries, width + 1))})

    totals = (vectors.select(column).mapInPandas(sums, "entry int, totals array<bigint>")
              .groupBy("entry").agg(*[F.sum(F.col("totals")[n]) for n in range(width + 1)]))
    books = books.reshape(parts * entries, width).copy()
    for entry, *total, count in totals.collect():
        if count:
            books[entry] = [component // count for component in total]
    return books.reshape(parts, entries, width)


def train(vectors: DataFrame, column: str = "embedding", id_column: str = "vec_id", parts: int = PARTS,
          entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks, as parts by entries by components, for the rows of ``whole_vectors``."""
    books = start_books(vectors, column, id_column, parts, entries)
    for _ in range(rounds if books.size else 0):
        books = improved(vectors.where(F.size(column) == parts * books.shape[2]), column, books)
    return books


def encode(vector: Column, books: np.ndarray) -> Column:
    """A struct of the vector's ``code``, two hex digits for each part, and its ``error``, the
    squared distance from what the code stands for."""
    @F.pandas_udf("struct<code:string,error:bigint>")
    def coded(vectors: pd.Series) -> pd.DataFrame:
        if vectors.empty:
            return pd.DataFrame({"code": [], "error": []})
        found = [nearest_entries(rows, book) for rows, book in zip(_cut(vectors, len(books)), books, strict=True)]
        codes = np.stack([code for code, _ in found], 1).astype(np.uint8)
        return pd.DataFrame({"code": [code.tobytes().hex() for code in codes],
                             "error": sum(error for _, error in found)})
    return coded(vector)


def compress(vectors: DataFrame, column: str = "embedding", id_column: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """The rows of ``vectors`` that can be coded, with ``code`` and ``error`` in place of the vector,
    and the codebooks."""
    whole = whole_vectors(vectors, column)
    books = train(whole, column, id_column)
    coded = (whole.where(F.size(column) == books.shape[0] * books.shape[2])
             .withColumn(column, encode(F.col(column), books)))
    kept = [F.col(name) for name in vectors.columns if name != column]
    return coded.select(*kept, F.col(column)["code"].alias("code"), F.col(column)["error"].alias("error")), books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
