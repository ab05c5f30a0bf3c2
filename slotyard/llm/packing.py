"""Packs tokenized documents into fixed-size training sequences, in their order.

Documents are laid end to end, each followed by an end id. Dynamic programming
over the places where a cut may fall (ends of documents and sentences) chooses
the cuts: a sequence costs its padding, and a cut inside a document costs
``CUT_COST`` more. The best place for the previous cut is the minimum of a
window that slides over the tokens, which a monotone queue gives in constant
time, so the work grows with the number of places. Stretches longer than a
sequence without such a place may also be cut at every token that completes one.

Every task packs the rows of its own partition, ``BLOCK_TOKENS`` at a time; the
sequence still open at the end of a block goes on in the next one. Nothing is
shuffled. A task holds one block however long its partition is, and all ids of a text that
is longer than a block.
Only the last sequence of a partition is padded for want of documents.

NULL and empty texts give the end id alone.
"""

from __future__ import annotations

import re
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from slotyard.llm.chunks import ChunkTable

SEQUENCE_TOKENS = 4096
# Padding, in tokens, that is worth avoiding a cut inside a document.
CUT_COST = 24
BLOCK_TOKENS = 1 << 20

# Words whose ids a worker remembers for their next use with other marks or capitals.
MAX_WORDS = 1 << 19
# Letters below U+0130, then ASCII marks.
_WORD_AND_MARKS = re.compile(r"([A-Za-zªµºÀ-ÖØ-öø-\u012F]+)([!-/:-@\[-`{-~]*)")

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class _ByteChars(dict):
    """How the byte-level vocabulary writes a character: one sign for each of its bytes."""

    def __missing__(self, char: int) -> str:
        parts = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(char))
        self[char] = parts[0][0]
        return self[char]


@lru_cache(maxsize=4)
def _load(tokenizer_file: str) -> tuple[ChunkTable, np.ndarray]:
    """The chunk table, and for each id whether it ends a sentence."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    byte_chars = _ByteChars()

    def whole(chunks: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    @lru_cache(MAX_WORDS)
    def plain(word: str) -> bytes:
        signs = word if word.isascii() else word.translate(byte_chars)
        return array("I", [t.id for t in tokenizer.model.tokenize(signs)]).tobytes()

    def segment(chunks: list[str]) -> list[bytes]:
        # Marks after a word are a token run of their own, so "word", "word." and "Word," share
        # their first ids. These letters need no step before the merges but lower case.
        split = [_WORD_AND_MARKS.fullmatch(c) for c in chunks]
        words = {word: plain(word) for word in {m[1].lower() for m in split if m}}
        other = list({m[2] if m else c for c, m in zip(chunks, split, strict=True)})
        other = dict(zip(other, whole(other), strict=True))
        return [words[m[1].lower()] + other[m[2]] if m else other[c]
                for c, m in zip(chunks, split, strict=True)]

    ends = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    ends[[i for piece, i in tokenizer.get_vocab().items()
          if piece.removesuffix("</w>")[-1:] in (".", "!", "?")]] = True
    return ChunkTable(lambda text: text.replace("\n", " ").split(" "), segment), ends


def choose_cuts(places: np.ndarray, costs: np.ndarray, size: int) -> list[int]:
    """Indexes of the chosen places, the first place included.

    ``places`` are ascending token positions at most ``size`` apart. All
    sequences between cuts are full up to their padding; what follows the last
    cut fits in one sequence and is left open.
    """
    at, cost = places.tolist(), costs.tolist()
    best, back = [0] * len(at), [0] * len(at)
    # Waiting holds earlier places with ascending best cost plus position.
    waiting = deque([0])
    for i in range(1, len(at)):
        here = at[i]
        while here - at[waiting[0]] > size:
            waiting.popleft()
        j = waiting[0]
        back[i] = j
        best[i] = best[j] + at[j] + size - here + cost[i]
        key = best[i] + here
        while waiting and best[waiting[-1]] + at[waiting[-1]] >= key:
            waiting.pop()
        waiting.append(i)
    last = min((i for i in range(len(at) - 1, -1, -1) if at[-1] - at[i] <= size and i < len(at) - 1),
               key=lambda i: (best[i], -i), default=0) if len(at) > 1 else 0
    cuts = [last]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


def _places(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray,
            size: int) -> tuple[np.ndarray, np.ndarray]:
    cut = np.append(True, sentence_end[ids])
    cut[doc_ends] = True
    places = np.flatnonzero(cut)
    for g in np.flatnonzero(np.diff(places) > size):
        cut[places[g] + size:places[g + 1]:size] = True
    places = np.flatnonzero(cut)
    costs = np.full(len(cut), CUT_COST)
    costs[doc_ends] = 0
    return places, costs[places]


class _Packer:
    """Documents waiting in one task, and the sequence that is still open."""

    def __init__(self, sentence_end: np.ndarray, size: int) -> None:
        self.sentence_end, self.size = sentence_end, size
        self.sequence = TaskContext.get().partitionId() << 40
        self.docs: list[tuple[int, int, int, bytes]] = []  # id, start, all its tokens, ids
        self.tokens = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        self.docs.append((doc_id, 0, len(ids) // 4, ids))
        self.tokens += len(ids) // 4

    def pieces(self, last: bool) -> pd.DataFrame:
        """The pieces of all sequences that are closed now; of all if ``last``."""
        ids = np.frombuffer(b"".join([d[3] for d in self.docs]), "<u4")
        ends = np.cumsum([len(d[3]) // 4 for d in self.docs])
        places, costs = _places(ids, ends, self.sentence_end, self.size)
        cuts = places[choose_cuts(places, costs, self.size)]
        stop = len(ids) if last else int(cuts[-1])
        bounds = np.union1d(cuts, np.append(ends, stop))
        bounds = bounds[bounds <= stop]
        begin, end = bounds[:-1], bounds[1:]
        doc = np.searchsorted(ends, begin, side="right")
        sequence = np.searchsorted(cuts, begin, side="right") - 1
        first = np.append(0, ends)[doc] - np.array([d[1] for d in self.docs], "i8")[doc]
        rows = pd.DataFrame({
            "doc_id": pd.Series([self.docs[d][0] for d in doc], dtype="Int64"),
            "start": begin - first, "length": end - begin,
            "ids": [ids[a:b].tobytes() for a, b in zip(begin, end, strict=True)],
            "doc_tokens": [self.docs[d][2] for d in doc],
            "sequence_id": self.sequence + sequence, "offset": begin - cuts[sequence]})
        self.sequence += len(cuts) - (not last)
        left, kept = [], 0
        for (doc_id, start, total, own), doc_end in zip(self.docs, ends.tolist(), strict=True):
            if doc_end > stop:
                cut = max(0, len(own) // 4 - (doc_end - stop))
                left.append((doc_id, start + cut, total, own[4 * cut:]))
                kept += len(own) // 4 - cut
        self.docs, self.tokens = left, kept
        return rows


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 2,
         sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: where it lies and its ids.

    ``start`` counts the document's ids before the piece, ``offset`` those of
    the sequence before it. ``ids`` are unsigned 32-bit integers, little-endian.
    A sequence is padded to ``sequence_tokens`` by whoever reads it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, sentence_end = _load(tokenizer_file)
        packer = _Packer(sentence_end, sequence_tokens)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], table.encode(batch["text"]), strict=True):
                packer.add(None if pd.isna(doc_id) else int(doc_id), ids + end)
                if packer.tokens >= BLOCK_TOKENS:
                    yield packer.pieces(last=False)
        if packer.docs:
            yield packer.pieces(last=True)

    return docs.select("doc_id", "text").mapInPandas(run, PIECES)
