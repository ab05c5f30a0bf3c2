"""A table from distinct text chunks to their token ids.

A tokenizer whose tokens never cross white space gives each chunk between two
spaces the same ids wherever it stands. So a chunk is segmented once, and the
ids of a text are its chunks' ids joined in order of position.

The table belongs to one Python worker. When it holds ``MAX_CHUNKS`` entries, only those that
the current texts use stay, which are the common ones. That bounds memory and changes no
result: a chunk that comes back is segmented again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

MAX_CHUNKS = 700_000
# Texts are split and looked up in blocks of about this many characters.
BLOCK_CHARS = 2_000_000


class ChunkTable:
    """``split`` cuts a text into chunks; ``segment`` gives the 32-bit ids of each chunk, as bytes."""

    def __init__(self, split: Callable[[str], list[str]],
                 segment: Callable[[list[str]], list[bytes]]) -> None:
        self.split, self.segment = split, segment
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in the order given; none for NULL."""
        block, chars = [], 0
        for text in texts:
            block.append(self.split(text) if text else [])
            chars += len(text or "")
            if chars >= BLOCK_CHARS:
                yield from self._ids(block)
                block, chars = [], 0
        yield from self._ids(block)

    def _ids(self, block: list[list[str]]) -> Iterator[bytes]:
        chunks = set().union(*block)
        if len(self.known) + len(chunks) > MAX_CHUNKS:
            self.known = {c: self.known[c] for c in chunks & self.known.keys()}
        new = list(chunks - self.known.keys())
        self.known.update(zip(new, self.segment(new), strict=True))
        known = self.known
        for text in block:
            yield b"".join(map(known.__getitem__, text))
