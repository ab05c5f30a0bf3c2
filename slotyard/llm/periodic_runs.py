"""Stretches of a text that repeat one group of words over and over.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, for the smallest such period, and which no neighbouring word extends. It
counts if it is ``LEAST_REPEATS`` periods and ``LEAST_WORDS`` words long at least.

The first phase of Baier's suffix sorter groups suffixes by their longest Lyndon
prefix. It takes the groups from the highest down and lets the nearest lower
suffix on the left absorb them, so when a group's turn comes, the distance to
the next suffix that is left is the length of that prefix. Each run repeats such a
prefix under the order of the words or under the reverse order. So both
arrays are taken, and each prefix that comes again right after itself is
extended to both sides as far as words a period apart agree.

NULL and empty texts have no words and no runs. Words are compared whole, case
included. Time and memory grow in proportion to a text's words.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_REPEATS = 4
LEAST_WORDS = 6
WORD = re.compile(r"[^\x20\x09-\x0D]+")

RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"
FOUND_TYPE = f"struct<n_words:bigint,runs:{RUNS_TYPE},collapsed:string>"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place.

    ``ranks`` are whole numbers from 0 up, each of which occurs.
    """
    size = len(ranks)
    if not size:
        return []
    lengths, group = [0] * size, ranks[:]
    members: list[list[int]] = [[] for _ in range(max(ranks) + 1)]
    for at, rank in enumerate(ranks):
        members[rank].append(at)
    # Groups in order, each linked with the next lower and higher one; -1 ends the chain.
    below = list(range(-1, len(members) - 1))
    above = [*range(1, len(members)), -1]
    # Suffixes not yet absorbed. Place -1, the last one of each list, stands before the text.
    left, right = [*range(-1, size), 0], [*range(1, size + 1), 0, 0]
    now = len(members) - 1
    while now >= 0:
        own = [at for at in members[now] if group[at] == now]
        raised: dict[tuple[int, int], list[int]] = {}
        count = 0
        for n, at in enumerate(own, 1):
            after = right[at]
            lengths[at] = after - at
            count += 1
            if n < len(own) and own[n] == after:
                continue
            # A whole chain of this group ends here, and the suffix before it absorbs it.
            before = left[own[n - count]]
            right[before], left[after] = after, before
            if before >= 0:
                key = group[before], count
                if key in raised:
                    raised[key].append(before)
                else:
                    raised[key] = [before]
            count = 0
        # Of one group, those that absorbed most rank highest, so they are put in place first.
        for old, count in sorted(raised, key=_most_first) if len(raised) > 1 else raised:
            new, higher, moved = len(members), above[old], raised[old, count]
            members.append(moved)
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
            for at in moved:
                group[at] = new
        now = below[now]
    return lengths


def _most_first(key: tuple[int, int]) -> int:
    return -key[1]


def common_length(ranks: np.ndarray, one: int, other: int, step: int) -> int:
    """How many words from ``one`` and ``other`` on agree, to the right (step 1) or left (-1)."""
    found, block = 0, 16
    while True:
        room = len(ranks) - other if step > 0 else one + 1
        size = min(block, room)
        if size <= 0:
            return found
        if step > 0:
            differ = ranks[one:one + size] != ranks[other:other + size]
        else:
            differ = (ranks[one + 1 - size:one + 1] != ranks[other + 1 - size:other + 1])[::-1]
        first = int(differ.argmax())
        if differ[first]:
            return found + first
        found, one, other, block = found + size, one + step * size, other + step * size, 2 * block


def find_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, by start and then period."""
    known: dict[str, int] = {}
    up = [known.setdefault(word, len(known)) for word in words]
    if len(up) < LEAST_WORDS or len(known) == len(up):
        return []
    ranks, size = np.array(up), len(up)
    sums = _prefix_hashes(ranks)
    runs: set[tuple[int, int, int]] = set()
    for order in (up, [len(known) - 1 - rank for rank in up]):
        periods = np.array(lyndon_lengths(order))
        # Some root of a run starts in its first period, so it comes twice more at least, and
        # LEAST_REPEATS - 2 periods from there on agree with those one period later.
        starts = np.flatnonzero(np.arange(size) + (LEAST_REPEATS - 1) * periods <= size)
        period = periods[starts]
        starts = starts[_agree(sums, starts, period, (LEAST_REPEATS - 2) * period)]
        ends: dict[int, int] = {}
        for start in starts.tolist():
            q = int(periods[start])
            if start + q <= ends.get(q, 0):
                continue
            end = start + q + common_length(ranks, start, start + q, 1)
            begin = start - common_length(ranks, start - 1, start + q - 1, -1)
            ends[q] = end
            if end - begin >= max(LEAST_WORDS, LEAST_REPEATS * q):
                runs.add((begin, end - begin, q))
    return sorted(runs, key=lambda run: (run[0], run[2]))


# An odd factor, so that its powers never vanish modulo 2^64.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _prefix_hashes(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    powers = np.full(len(ranks) + 1, FACTOR)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.zeros(len(ranks) + 1, np.uint64)
    np.cumsum((ranks.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    return sums, powers


def _agree(hashes: tuple[np.ndarray, np.ndarray], start: np.ndarray, shift: np.ndarray,
           length: np.ndarray) -> np.ndarray:
    """False only where ``length`` words differ from those ``shift`` later; equal hashes are checked after."""
    sums, powers = hashes
    later = start + shift
    return ((sums[start + length] - sums[start]) * powers[shift]
            == sums[later + length] - sums[later])


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, with the first period alone of each run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[at] for at in np.flatnonzero(kept)]
    return " ".join(words)


def _found(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    runs = find_runs(words)
    return len(words), [{"start": a, "length": b, "period": q} for a, b, q in runs], collapse(words, runs)


def periodic_runs(text: Column) -> Column:
    """A struct of the number of words, the text's runs, and the text without their repeats."""
    @F.pandas_udf(FOUND_TYPE)
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_found, texts), columns=["n_words", "runs", "collapsed"])
    return found(text)


def longest_run(runs: Column) -> Column:
    """The longest run, the first of several and then that of least period; NULL without any."""
    ranked = F.array_min(F.transform(runs, lambda run: F.struct(
        (-run["length"]).alias("less"), run["start"].alias("start"), run["period"].alias("period"))))
    return F.when(ranked.isNotNull(), F.struct(
        ranked["start"].alias("start"), (-ranked["less"]).alias("length"), ranked["period"].alias("period")))


def runs_as_text(runs: Column) -> Column:
    """One line ``start,length,period`` for each run."""
    return F.array_join(F.transform(runs, lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
