"""Periodic runs, license scans and vector codes on small tables built here, against plain versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotyard.llm import license_scan, periodic_runs, vector_codes


def longest_lyndon_words(ranks):
    found = []
    for start in range(len(ranks)):
        words = [ranks[start:end] for end in range(start + 1, len(ranks) + 1)]
        found.append(max(len(w) for w in words if all(w < w[k:] for k in range(1, len(w)))))
    return found


def plain_runs(words):
    """Every stretch of words that equal those a period later, by trying all periods."""
    found = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_those_of_all_periods():
    draw = random.Random(1)
    for n in range(1500):
        text = draw.choices("abc"[:1 + n % 3], k=draw.randrange(20))
        text[5:5] = draw.choices("abc", k=draw.randrange(1, 6)) * draw.randrange(3, 8)
        known = sorted(set(text))
        ranks = [known.index(word) for word in text]
        if n < 300:
            assert periodic_runs.lyndon_lengths(ranks) == longest_lyndon_words(ranks)
        assert periodic_runs.find_runs(text) == plain_runs(text)


def test_runs_of_odd_texts(spark):
    many = "a b " * 20_000
    texts = [None, "", " \t", "one", "x x x x x", "x x x x x x", "X x X x X x X x", many, f"p {'q ' * 7}r", "é é " * 6]
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, runs int")
    rows = frame.select("text", periodic_runs.periodic_runs(F.col("text")).alias("found")).select(
        "text", "found.*", periodic_runs.longest_run(F.col("found.runs")).alias("longest"),
        periodic_runs.runs_as_text(F.col("found.runs")).alias("lines")).collect()
    found = {r.text: r for r in rows}
    assert len(rows) == len(texts)
    assert [found[t].longest for t in texts[:5]] == [None] * 5
    assert [tuple(found[t].longest) for t in texts[5:]] == [(0, 6, 1), (0, 8, 2), (0, 40_000, 2), (1, 7, 1), (0, 6, 1)]
    assert [found[t].collapsed for t in texts[5:9]] == ["x", "X x", "a b", "p q r"]
    assert found[texts[8]].lines == "1,7,1\n" and found[None].collapsed == ""
    assert frame.limit(0).select(periodic_runs.periodic_runs(F.col("text"))).count() == 0


def plain_labels(words):
    """Labels of phrases and of templates, each template compared with each block."""
    labels = {label for phrase, label in license_scan.PHRASES
              if f" {phrase} " in f" {' '.join(words)} "}
    for label, text in license_scan.TEMPLATES:
        template = text.lower().translate(str.maketrans(",.:/-", "     ")).split()
        need = license_scan.LEAST_SHARE * len(set(template))
        labels |= {label for start in range(0, len(words), len(template))
                   if len(set(template) & set(words[start:start + 2 * len(template)])) >= need}
    return ",".join(sorted(labels))


def test_licenses_equal_a_comparison_with_every_block(spark):
    draw, texts = random.Random(2), [None, "", "...", "cc by", "CC-BY cc by", "all rights, reserved", "rights reserved all"]
    vocabulary = sorted({word for _, text in license_scan.TEMPLATES for word in text.lower().split() if word.isalpha()})
    for n in range(120):
        label, quoted = license_scan.TEMPLATES[n % len(license_scan.TEMPLATES)]
        quoted = quoted.split()
        for _ in range(draw.randrange(4)):
            quoted[draw.randrange(len(quoted))] = draw.choice(vocabulary)
        texts.append(" ".join(draw.choices(vocabulary, k=draw.randrange(60)) + quoted + ["end"] * draw.randrange(30)))
    # Repeated and NULL ids, and columns named like those that the scan adds.
    rows = [(None if n % 7 == 0 else n // 2, text, "k", 1) for n, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, key string, words int")
    found = license_scan.scan(frame).collect()
    plain = [(row[0], plain_labels((row[1] or "").lower().translate(str.maketrans(",.:/-", "     ")).split()))
             for row in rows]
    assert sorted(((r.doc_id or -1), ",".join(r.labels)) for r in found) == sorted((i or -1, t) for i, t in plain)
    assert license_scan.scan(frame.limit(0)).count() == 0


def test_phrases_are_placed_by_words(spark):
    frame = spark.createDataFrame([(1, "É cc by, CC BY.\nAll rights reserved")], "doc_id long, text string")
    row = license_scan.scan(frame).first()
    assert (row.n_words, row.places, row.phrase_labels, row.score) == (8, [1, 3, 5], ["cc-by", "reserved"], 0.0)


@pytest.mark.parametrize("spread", [2, 60])
def test_nearest_entries_equal_a_full_search(spread):
    draw = np.random.default_rng(spread)
    for entries in (1, 5, 64):
        book = draw.integers(-spread, spread, (entries, 4))
        rows = draw.integers(-spread, spread, (500, 4))
        all_distances = ((rows[:, None] - book[None]) ** 2).sum(2)
        found, distance = vector_codes.nearest_entries(rows, book)
        # The first of equally near entries, as argmin gives it.
        assert (found == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()


def test_codebooks_equal_plain_means(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(300, 8)).round(2)
    odd = [(None, None), (7, [1.0] * 7 + [None]), (8, [float("nan")] * 8), (9, [float("inf")] * 8), (999, [1.0] * 4)]
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(vectors)] + odd
    whole = vector_codes.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5))
    books = vector_codes.train(whole, parts=2, entries=10, rounds=2)
    numbers = np.floor(vectors * 256).astype(int)
    for part, book in enumerate(books):
        own = numbers[:, part * 4:part * 4 + 4]
        plain = own[:10].copy()
        for _ in range(2):
            codes = ((own[:, None] - plain[None]) ** 2).sum(2).argmin(1)
            plain = np.array([own[codes == n].sum(0) // max(1, (codes == n).sum()) if (codes == n).any() else plain[n]
                              for n in range(10)])
        assert (book == plain).all()


def test_codes_of_few_or_no_vectors(spark):
    rows = [(1, [0.5] * 16, "a", 3), (1, [0.5] * 16, None, 4), (None, [0.0] * 16, "b", 5), (4, None, "b", 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string, error int")
    coded, books = vector_codes.compress(frame.select("vec_id", "embedding"))
    found = sorted((r.vec_id or 0, r.code, r.error) for r in coded.collect())
    assert found == [(0, "02" * 16, 0), (1, "00" * 16, 0), (1, "00" * 16, 0)] and books.shape == (16, 3, 1)
    coded, books = vector_codes.compress(frame.limit(0))
    assert coded.count() == 0 and books.size == 0
