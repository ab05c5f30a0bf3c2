"""Secret scans through a trigram inverted index.

Each rule is a regular expression. From its parse tree comes a Boolean query
over trigrams that every match must contain: trigrams of a literal are joined
by AND, alternatives by OR. Per block of documents an inverted index maps each
trigram that some rule asks for to its postings, a bitmap of the documents that
contain it. A rule's postings are intersected and united as its query says, and
only the documents left are searched with the expression itself. A rule
without mandatory trigrams searches every document. The index only saves
searches: the matches are those of searching every text with every rule.

NULL and empty texts have no secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as ops
from re import _parser as parser
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts go through the index in blocks of about this many characters.
BLOCK_CHARS = 8_000_000


class Rule(NamedTuple):
    """Matches whose ``group`` has fewer than ``min_chars`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0
    any_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", group=2, min_chars=8, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", min_chars=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Published token formats of widely used services, and private key blocks.
FORMAT_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN (?:RSA |EC |OPENSSH )?PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
                        r"(?:-----END (?:RSA |EC |OPENSSH )?PRIVATE KEY-----)?"),
)
RULES = BASE_RULES + FORMAT_RULES

SPANS = "array<struct<kind:string,start:int,end:int>>"

# A query is None (no condition), a trigram, ("and", queries) or ("or", queries).
Query = None | str | tuple


def _joined(how: str, parts: list[Query]) -> Query:
    if how == "or" and None in parts:
        return None
    parts = list(dict.fromkeys(p for p in parts if p is not None))
    return parts[0] if len(parts) == 1 else (how, tuple(parts)) if parts else None


def _texts(node: tuple) -> list[str] | None:
    """All strings that a short piece of pattern can match, in lower case, or None."""
    op, value = node
    if op is ops.LITERAL:
        return [chr(value).lower()]
    if op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
        return [chr(char).lower() for _, char in value]
    if op is ops.SUBPATTERN:
        return _all_texts(value[3])
    if op is ops.BRANCH:
        found = [_all_texts(branch) for branch in value[1]]
        return None if None in found else [t for texts in found for t in texts]
    if op is ops.MAX_REPEAT and value[1] == 1:
        inner = _all_texts(value[2])
        return None if inner is None else inner if value[0] else ["", *inner]
    return None


def _all_texts(nodes) -> list[str] | None:
    texts = [""]
    for node in nodes:
        more = _texts(node)
        if more is None or len(texts) * len(more) > 64:
            return None
        texts = [a + b for a in texts for b in more]
    return texts


def _of_texts(texts: list[str]) -> Query:
    return _joined("or", [_joined("and", [t[i:i + 3] for i in range(len(t) - 2)]) for t in texts])


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that a text must contain for the pattern to match."""
    return _query(parser.parse(pattern))


def _query(nodes) -> Query:
    found, run = [], [""]
    for node in nodes:
        texts = _texts(node)
        if texts is not None and len(run) * len(texts) <= 64:
            run = [a + b for a in run for b in texts]
            continue
        found.append(_of_texts(run))
        run = [""] if texts is None else texts
        op, value = node
        if op is ops.SUBPATTERN and texts is None:
            found.append(_query(value[3]))
        elif op is ops.BRANCH and texts is None:
            found.append(_joined("or", [_query(branch) for branch in value[1]]))
        elif op is ops.MAX_REPEAT and value[0] and texts is None:
            found.append(_query(value[2]))
    return _joined("and", [*found, _of_texts(run)])


class _Index(dict):
    """Postings by trigram, made when a query first asks for them."""

    def __init__(self, texts: list[str]) -> None:
        super().__init__()
        self.lower = pc.ascii_lower(pa.array(texts, pa.large_string()))

    def __missing__(self, trigram: str) -> pa.Array:
        self[trigram] = pc.match_substring(self.lower, trigram)
        return self[trigram]


def _postings(query: Query, index: _Index) -> pa.Array:
    if isinstance(query, str):
        return index[query]
    how, parts = query
    found = _postings(parts[0], index)
    for part in parts[1:]:
        if how == "and" and not found.true_count:
            break
        found = (pc.and_ if how == "and" else pc.or_)(found, _postings(part, index))
    return found


def _search(rules: tuple[Rule, ...]):
    """A function from a block of texts to each text's spans."""
    ready = [(r, re.compile(r.pattern, re.ASCII | re.IGNORECASE * r.any_case),
              trigram_query(r.pattern)) for r in rules]

    def search(texts: list[str]) -> list[list[tuple[str, int, int]]]:
        index = _Index(texts)
        spans: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        for rule, expression, query in ready:
            rows = range(len(texts)) if query is None else pc.indices_nonzero(
                _postings(query, index)).to_pylist()
            for row in rows:
                spans[row] += [(rule.kind, m.start(), m.end())
                               for m in expression.finditer(texts[row])
                               if m.end(rule.group) - m.start(rule.group) >= rule.min_chars]
        order = {rule.kind: n for n, (rule, _, _) in enumerate(ready)}
        return [sorted(found, key=lambda s: (s[1], order[s[0]], s[2])) for found in spans]

    return search


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    block, chars = [], 0
    for text in texts:
        block.append(text)
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans of secrets in a text, by start and then by the order of the rules.

    Positions are code points, the end exclusive. Matches of one rule don't
    overlap; those of different rules may.
    """

    @F.pandas_udf(SPANS)
    def spans_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search = _search(rules)
        for texts in batches:
            texts = [text or "" for text in texts]
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in spans]
                             for block in _blocks(texts) for spans in search(block)], dtype=object)

    return spans_of(text)


def redact(docs: DataFrame, mask: str = "[SECRET]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``, overlapping ones by a single mask.

    ``n_chars`` follows the new text. Rows without secrets stay as they are.
    """
    spans = F.col("_spans")
    empty = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    cut = F.aggregate(
        spans, empty,
        lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(F.struct(
            F.when((s["start"] < done["at"]) & (done["at"] > 0), done["text"]).otherwise(
                F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]),
                         F.lit(mask))).alias("text"),
            s["end"].alias("at"))),
        lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1,
                                                        F.length("text"))))
    found = F.size(spans) > 0
    text = F.when(found, cut).otherwise(F.col("text"))
    return (docs.withColumn("_spans", secret_spans(F.col("text"), rules))
            .withColumn("_text", text)
            .withColumn("n_chars", F.when(found, F.length("_text").cast("long")).otherwise(F.col("n_chars")))
            .withColumn("text", F.col("_text")).select(*docs.columns))
