"""SentencePiece encoding and decoding with a table of distinct marked words.

SentencePiece writes each space as the marker U+2581. No piece of the models
meant here has a marker after another character, so no piece crosses from one
marked word into the next. Each distinct marked word (its markers and the
characters up to the next marker) is therefore segmented once by the library,
and the ids of a text are joined back by position. ``check_model`` refuses a
model for which this does not hold.

NULL and empty texts encode to the end id alone and decode to an empty text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from slotyard.llm.chunks import ChunkTable

# Results leave a worker in batches of so many rows, which keeps few of them in memory.
ROWS_OUT = 500

MARKER = "▁"
_MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
_MARKER_RUN = re.compile(f"^ |[ {MARKER}]{{2}}|{MARKER}")


def marked_words(text: str) -> list[str]:
    """The words of a text with the markers before them, each without its first marker.

    The library puts that marker before any text it segments, the words included.
    """
    if _MARKER_RUN.search(text):
        return [word[1:] for word in _MARKED_WORD.findall(f" {text}")]
    return text.split(" ")


def check_model(model: sentencepiece.SentencePieceProcessor) -> None:
    """Raises ValueError if a piece can cross a marker or spaces are not kept as they are."""
    crossing = [p for p in map(model.id_to_piece, range(model.get_piece_size()))
                if MARKER in p.lstrip(MARKER)]
    if crossing:
        raise ValueError(f"pieces cross white-space markers, such as {crossing[0]!r}")
    if model.encode(" a  b", out_type=str) != model.encode(" a", out_type=str) + model.encode(
            " b", out_type=str):
        raise ValueError("the model removes spaces or adds no marker before a text")


@lru_cache(maxsize=4)
def _load(model_file: str) -> tuple[sentencepiece.SentencePieceProcessor, ChunkTable]:
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    check_model(model)

    lone_marker = [model.piece_to_id(MARKER)]

    def segment(words: list[str]) -> list[bytes]:
        return [array("I", ids if word else lone_marker).tobytes()
                for word, ids in zip(words, model.encode(words, num_threads=1), strict=True)]

    return model, ChunkTable(marked_words, segment)


def encode(text: Column, model_file: str) -> Column:
    """Token ids of a text, as the library gives them, and the end id."""

    @F.pandas_udf("array<int>")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, table = _load(model_file)
        end = array("I", [model.eos_id()]).tobytes()
        for texts in batches:
            yield pd.Series([np.frombuffer(ids + end, "i4") for ids in table.encode(texts)],
                            dtype=object)

    return ids_of(text)


def round_trip(text: Column, model_file: str) -> Column:
    """The ids that ``encode`` gives, and as ``text`` what ``decode`` makes of them.

    One Python worker does both, so the ids of a text are not sent back to another one.
    """

    @F.pandas_udf("ids array<int>, text string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, table = _load(model_file)
        end = array("I", [model.eos_id()]).tobytes()
        for texts in batches:
            for at in range(0, len(texts), ROWS_OUT):
                ids = [np.frombuffer(i + end, "i4") for i in table.encode(texts.iloc[at:at + ROWS_OUT])]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                    "text": [model.decode(i.tolist()) for i in ids]})

    return both(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text that the library's ``decode`` makes of the ids."""

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, _ = _load(model_file)
        for rows in batches:
            yield pd.Series([model.decode(r.tolist()) if r is not None else "" for r in rows],
                            dtype=object)

    return text_of(ids)
