"""A bigram language model held in a log-frequency Bloom filter.

Tokens are the words of a text in lower case (A to Z only) and one end. Counts
of words and word pairs are quantised: a count of level q is at least ``BASE``
to the power q. The filter holds an n-gram once for each level from 0 up to its own, so a reader
finds the level by probing for 0, 1, 2 and so on until a probe fails, and a
false positive can only raise a count by a level or so. Probabilities of pairs
are interpolated with those of words, which have one added to every count.

The filter grows with the text learnt from, so no task or worker holds it whole. It is
kept in parts by the first bits of an n-gram's key, and the number of parts
follows the length of all texts. To score, each block of texts sends its distinct keys to
their parts and gets the levels back.

Keys travel as arrays for a block and a part, so that shuffles move arrays and
not a row for each pair of words. NULL texts are empty. Texts count by row: repeated
and NULL ids do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotyard.llm.storage import numbered, stored

BASE = 1.5
PAIR_WEIGHT = 0.6
# At 12 bits and two probes for each entry about one in forty probes is wrong.
BITS_PER_ENTRY, PROBES = 12, 2
# Characters of text for each part: a task gets at most one key for each of their words.
PART_CHARS = 64_000_000
LEAST_PART_BITS = 4

_BLOCK_CHARS = 8_000_000
_END, _START = np.uint64(0x1D8E4E27C47D124F), np.uint64(0xEB44ACCAB455D165)
_MODEL = ("pairs boolean, part int, filter binary, keys binary, counts binary, "
          "n_distinct long, n_all long")


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def token_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens and of each with the one before it, and the tokens of each text."""
    words = [text.encode("utf-8", "surrogatepass").lower().split() for text in texts]
    sizes = np.fromiter(map(len, words), "i8", len(words)) + 1
    ends = np.cumsum(sizes) - 1
    keys = np.full(int(sizes.sum()), _END)
    inside = np.ones(len(keys), bool)
    inside[ends] = False
    flat = np.empty(int(inside.sum()), object)
    flat[:] = [w for text in words for w in text]
    keys[inside] = pd.util.hash_array(flat, categorize=False)
    before = np.append(_START, keys[:-1])
    before[ends[:-1] + 1] = _START
    return keys, _mix(before * np.uint64(0x9E3779B97F4A7C15) + keys), sizes


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, list, list[str]]]:
    """Blocks of texts with their ids, each named after the number of its first row."""
    name, ids, texts, chars = 0, [], [], 0
    for batch in batches:
        for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"], strict=True):
            name = name if texts else row
            ids.append(doc_id)
            texts.append(text or "")
            chars += len(text or "")
            if chars >= _BLOCK_CHARS:
                yield name, ids, texts
                ids, texts, chars = [], [], 0
    if texts:
        yield name, ids, texts


def part_bits(docs: DataFrame) -> int:
    """How many first bits of a key choose its part."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(LEAST_PART_BITS, int(np.ceil(np.log2(max(chars / PART_CHARS, 1)))))


def _by_part(keys: np.ndarray, bits: int) -> tuple[np.ndarray, list[slice]]:
    """The parts that sorted keys belong to, and where the keys of each lie."""
    part = (keys >> np.uint64(64 - bits)).astype("i4")
    cuts = np.flatnonzero(np.append(True, np.diff(part) != 0))
    return part[cuts], [slice(a, b) for a, b in zip(cuts, np.append(cuts[1:], len(keys)), strict=True)]


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.floor(np.log(np.maximum(counts, 1)) / np.log(BASE) + 1e-9).astype("i8")


def _bits(keys: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    """Where an entry's bit lies within a filter of ``size`` bytes."""
    return (_mix(keys + np.uint64((level * PROBES + probe + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
            % np.uint64(8 * size)).astype("i8")


def build_filter(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """A filter with room for every distinct key at each level up to that of its count."""
    levels = _levels(counts)
    size = int((levels + 1).sum()) * BITS_PER_ENTRY // 8 + 64
    bits = np.zeros(8 * size, bool)
    for level in range(int(levels.max(initial=-1)) + 1):
        keys, levels = keys[levels >= level], levels[levels >= level]
        for probe in range(PROBES):
            bits[_bits(keys, level, probe, size)] = True
    return np.packbits(bits).tobytes()


def probe_levels(held: bytes, keys: np.ndarray) -> np.ndarray:
    """The level that a filter gives for each key, -1 if absent."""
    filled = np.frombuffer(held, "u1")
    levels, own, level = np.full(len(keys), -1, "i1"), np.arange(len(keys)), 0
    while len(own) and len(filled):
        for probe in range(PROBES):
            bits = _bits(keys[own], level, probe, len(filled))
            own = own[(filled[bits >> 3] >> (7 - (bits & 7)).astype("u1")) & 1 == 1]
        levels[own], level = level, level + 1
    return levels


def _counts_of(levels: np.ndarray) -> np.ndarray:
    """The middle of each level, 0 for absent keys."""
    return np.where(levels < 0, 0.0, np.where(levels == 0, 1.0, BASE ** (levels + 0.5)))


def learn(docs: DataFrame, bits: int) -> DataFrame:
    """The model of all texts: a row with its filter for each part of the words and of the pairs.

    Rows for words also have the exact counts: sorted ``keys`` and their ``counts``.
    """

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, _, texts in _blocks(batches):
            for pairs, found in enumerate(token_keys(texts)[:2]):
                keys, counts = np.unique(found, return_counts=True)
                parts, spans = _by_part(keys, bits)
                yield pd.DataFrame({"pairs": bool(pairs), "part": parts,
                                    "keys": [keys[s].tobytes() for s in spans],
                                    "counts": [counts[s].astype("u4").tobytes() for s in spans]})

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = bool(rows["pairs"].iloc[0])
        keys = np.frombuffer(b"".join(rows["keys"]), "u8")
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        counts = np.frombuffer(b"".join(rows["counts"]), "u4")[order].astype("i8")
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, counts = keys[first], np.add.reduceat(counts, first)
        return pd.DataFrame({"pairs": [pairs], "part": rows["part"].iloc[:1].to_numpy(),
                             "filter": [build_filter(keys, counts)],
                             "keys": [b"" if pairs else keys.tobytes()],
                             "counts": [b"" if pairs else counts.tobytes()],
                             "n_distinct": [len(keys)], "n_all": [int(counts.sum())]})

    counted = numbered(docs.select("doc_id", "text")).mapInPandas(
        local, "pairs boolean, part int, keys binary, counts binary")
    return stored(counted.groupBy("pairs", "part").applyInPandas(total, _MODEL), "ngram_model")


def look_up(docs: DataFrame, model: DataFrame, bits: int) -> DataFrame:
    """For each block of ``docs`` and each part: the levels of the block's distinct keys, in order.

    Rows for words also have the exact counts.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, _, texts in _blocks(batches):
            for pairs, found in enumerate(token_keys(texts)[:2]):
                keys = np.unique(found)
                parts, spans = _by_part(keys, bits)
                yield pd.DataFrame({"block": block, "pairs": bool(pairs), "part": parts,
                                    "keys": [keys[s].tobytes() for s in spans]})

    def answer(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        held_filter = held["filter"].iloc[0] if len(held) else b""
        known = np.frombuffer(held["keys"].iloc[0] if len(held) else b"", "u8")
        known_counts = np.frombuffer(held["counts"].iloc[0] if len(held) else b"", "i8")
        levels, counts = [], []
        for wanted, pairs in zip(asked["keys"], asked["pairs"], strict=True):
            keys = np.frombuffer(wanted, "u8")
            levels.append(probe_levels(held_filter, keys).tobytes())
            exact = np.zeros(0 if pairs else len(keys), "i8")
            if len(known) and not pairs:
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                exact = np.where(known[at] == keys, known_counts[at], 0)
            counts.append(exact.tobytes())
        return asked[["block", "pairs", "part"]].assign(levels=levels, counts=counts)

    asked = docs.mapInPandas(ask, "block long, pairs boolean, part int, keys binary")
    return model.groupBy("pairs", "part").cogroup(asked.groupBy("pairs", "part")).applyInPandas(
        answer, "block long, pairs boolean, part int, levels binary, counts binary")


def word_scores(docs: DataFrame, training: Column) -> DataFrame:
    """A row for each of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``training`` says which rows are learnt from. The scores are log10 probabilities:
    ``base_score`` uses exact word counts with one added to each, ``score`` is the bigram
    model's. ``docs`` is read more than once and must be a table read from files.
    """
    bits = part_bits(docs)
    model = learn(docs.where(training), bits)
    n_words, n_tokens = model.where("not pairs").agg(
        F.coalesce(F.sum("n_distinct"), F.lit(0)), F.coalesce(F.sum("n_all"), F.lit(0))).first()
    total = float(n_tokens + n_words + 1)
    # Ids travel as text: pandas would turn whole numbers next to a NULL into fractions.
    rows = numbered(docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text"))

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, ids, texts in _blocks(batches):
            # One line for each text; which white space stands between words does not matter.
            lines = "\n".join([text.replace("\n", " ") for text in texts])
            yield pd.DataFrame({"block": [block], "ids": [ids], "texts": [
                zstandard.compress(lines.encode("utf-8", "surrogatepass"))]})

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts = zstandard.decompress(block["texts"].iloc[0]).decode("utf-8", "surrogatepass").split("\n")
        keys, pairs, sizes = token_keys(texts)
        first = np.cumsum(sizes) - sizes
        answers = answers.sort_values("part")
        of_words, of_pairs = answers[~answers["pairs"]], answers[answers["pairs"]]
        distinct, at = np.unique(keys, return_inverse=True)
        near = _counts_of(np.frombuffer(b"".join(of_words["levels"]), "i1"))
        exact = np.frombuffer(b"".join(of_words["counts"]), "i8")[at]
        together = _counts_of(np.frombuffer(b"".join(of_pairs["levels"]), "i1"))[
            np.unique(pairs, return_inverse=True)[1]]
        # The word before each token; before the first one stands the start of every text.
        context = np.append(0.0, near[at][:-1])
        context[first] = near[np.searchsorted(distinct, _END)]
        single = (near[at] + 1) / total
        joint = np.minimum(together / np.maximum(context, 1), 1.0)
        logs = np.log10(np.where(context > 0, PAIR_WEIGHT * joint + (1 - PAIR_WEIGHT) * single, single))
        return pd.DataFrame({
            "doc_id": block["ids"].iloc[0], "n_tokens": sizes,
            "n_known": np.add.reduceat((exact > 0).astype("i8"), first), "train_tokens": n_tokens,
            "base_score": np.add.reduceat(np.log10((exact + 1) / total), first),
            "score": np.add.reduceat(logs, first)})

    blocks = rows.mapInPandas(compress, "block long, ids array<string>, texts binary")
    scored = blocks.groupBy("block").cogroup(look_up(rows, model, bits).groupBy("block")).applyInPandas(
        score, "doc_id string, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
