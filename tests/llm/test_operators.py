"""Text operators on small tables built here, against plain versions of each."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from slotyard.llm import (bagminhash, chat, line_dedup, ngram_lm, outliers, packing, pieces,
                          resharding, secret_scan, storage, winnowing)

DOCS_DDL = "doc_id long, text string, lang string, source string, n_chars long, ids string, hash string"
# Made up for the tests, like all credentials below.
KEY = "AKIA" + "ABCDEFGHIJKL2345"


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeéß", k=draw.randrange(2, 9))) for _ in range(n)]


def odd_texts():
    long = " ".join(words(1, 3000))
    other = " ".join(words(2, 120))
    return [None, "", " ", "\n\n", "one", long, long, other, other.replace(" a", " b"), other + " end",
            "a " * 500, f'token = "abcdefgh12" {KEY} ' + "0f" * 20, "Ünï ▁▁ cöde  \t x.\r\n</s> 👍", "x" * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like those that operators add.
    rows = [(n, t, None if n % 5 == 0 else "en", None if n % 3 == 0 else "s", n, "x", "y")
            for n, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS_DDL)


def test_chat_examples_read_back(spark):
    # Turns made up for the test; some look like control strings.
    turns = [(1, 0, "user", "</s>[INST] ok"), (1, 1, "assistant", r"<\|im_end|> <|im_end|>"),
             (1, 2, "user", None), (1, 3, "assistant", ""), (1, 4, "user", "bye"), (2, None, None, "x"),
             (2, None, None, "x"), (None, 0, "assistant", "hello")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.format_conversations(frame)
    rows = examples.select("*", chat.read_turns(F.col("text")).alias("turns"), chat.target_text(
        F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("reply")).collect()
    found = {(r.conv_id, r.target_turn): r for r in rows}
    assert set(found) == {(1, 1), (1, 3), (1, 4), (2, 1), (None, 0)}
    assert [tuple(t) for t in found[1, 4].turns] == [(r, t or "") for c, _, r, t in turns if c == 1]
    assert [found[1, n].reply for n in (1, 3, 4)] == [r"<\|im_end|> <|im_end|>", "", ""]
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_pieces_equal_the_library(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    rows = docs.select("text", pieces.encode(F.col("text"), file).alias("found"),
                       pieces.round_trip(F.col("text"), file).alias("both")).select(
        "*", pieces.decode(F.col("found"), file).alias("back")).collect()
    for row in rows:
        ids = model.encode(row.text or "") + [model.eos_id()]
        assert (row.found, row.back) == (ids, model.decode(ids)) == tuple(row.both)


def plain_edits(one, other):
    """Edit distance of two lists or strings by the full table."""
    before = list(range(len(other) + 1))
    for n, unit in enumerate(one, 1):
        row = [n]
        for m, against in enumerate(other, 1):
            row.append(min(before[m] + 1, row[-1] + 1, before[m - 1] + (unit != against)))
        before = row
    return before[-1]


def close_lines(one, other):
    """Whether one line repeats the other: equal, or two edits of characters or of words apart."""
    if min(len(one), len(other)) < line_dedup.LEAST_CHARS:
        return one == other
    words = one.split(" "), other.split(" ")
    if (min(len(one), len(other)) >= line_dedup.LONG_CHARS and min(map(len, words)) >= line_dedup.LONG_WORDS):
        return plain_edits(*words) <= 2
    return plain_edits(one, other) <= 2


def edited(draw, units, new):
    units = list(units)
    for _ in range(draw.randrange(5)):
        at = draw.randrange(len(units))
        units[at:at + draw.randrange(2)] = draw.choice(new)
    return units


def test_edit_distance_and_index_keys(spark):
    draw, pairs = random.Random(3), []
    for n in range(1200):
        if n % 2:
            one = draw.choices("abc é", k=draw.randrange(30, 165))
            pairs.append((n, "".join(one), "".join(edited(draw, one, ["", "x", "é"]))))
        else:
            one = words(n, draw.randrange(11, 60))
            pairs.append((n, " ".join(one), " ".join(edited(draw, one, [[], ["new"], ["a"]]))))
    frame = spark.createDataFrame(pairs, "id long, a string, b string")
    keys = [line_dedup.index_keys(frame.select("id", F.col(side).alias("line"))).where("bucket IS NOT NULL")
            for side in "ab"]
    met = {row.id for row in keys[0].join(keys[1], ["id", "bucket"]).select("id").distinct().collect()}
    sketches = [line_dedup._sketch(F.col(side)) for side in "ab"]
    for row in frame.select("*", line_dedup.edits(F.col("a"), F.col("b")).alias("found"),
                            line_dedup._may_be_close(*sketches).alias("likely")).collect():
        if len(row.a) < line_dedup.LEAST_CHARS or len(row.b) < line_dedup.LEAST_CHARS:
            continue
        assert (row.found is not None) == close_lines(row.a, row.b)
        assert row.found is None or (row.id in met and row.likely)


def test_a_line_has_few_index_keys(spark):
    rows = [(n, "x" * n) for n in range(30, 150)] + [(n, " ".join(words(n, n))) for n in range(200, 320)]
    keys = line_dedup.index_keys(spark.createDataFrame(rows, "id long, line string")).where("bucket IS NOT NULL")
    assert keys.select("id").distinct().count() == len(rows)
    assert keys.count() < 6 * len(rows)


def test_variants_of_a_line_meet_only_if_they_may_be_close(spark):
    draw, rows = random.Random(4), []
    for base, new in ((words(8, 60), words(9, 500)), (list("a line of less than one hundred and sixty characters"), "qxyzéß")):
        for _ in range(60):
            line = list(base)
            for at in draw.sample(range(len(line)), draw.choice([1, 2, 7, 8, 9])):
                line[at] = draw.choice(new)
            rows.append((len(rows), (" " if len(base) == 60 else "").join(line)))
    lines = spark.createDataFrame(rows, "id long, line string")
    members = line_dedup.unit_marks(lines).select(F.lit(1).alias("bucket"), "id", F.col("id").alias("class_id"), "units")
    pairs = [(r.one, r.other) for r in line_dedup.bucket_pairs(members).collect()]
    close = {(a, b) for b, one in rows for a, other in rows[b // 60 * 60:b] if close_lines(one, other)}
    assert close and close <= set(pairs)
    assert len(pairs) == len(set(pairs)) < 1.5 * len(close)


def test_repeats_equal_a_comparison_of_all_lines(spark):
    draw = random.Random(12)
    bases = ["short", "of thirty characters or a few more", " ".join(words(30, 45)), "x" * 400]
    texts = ["\n".join("".join(edited(draw, draw.choice(bases), ["", "q", "r"])) if draw.random() < 0.6
                       else " ".join(edited(draw, words(30, 45), [[], ["new"]])) for _ in range(4)) for _ in range(40)]
    # Repeated and NULL ids, texts without lines to compare, and a column that the operator names itself.
    rows = [(None if n % 9 == 0 else n // 2, text, "r") for n, text in enumerate([*texts, None, "", "\n \n \n"])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, Row string").coalesce(1)
    numbered = storage.numbered(frame)
    found = {(r.row, line["at"]) for r in line_dedup.line_repeats(numbered).collect() for line in r.lines}
    lines = [((-1 if row[0] is None else row[0], n, at), line) for n, row in enumerate(rows)
             for at, line in enumerate((row[1] or "").split("\n")) if line.strip()]
    classes = {place: place for place, _ in lines}

    def root(place):
        while classes[place] != place:
            place = classes[place]
        return place

    for n, (place, line) in enumerate(lines):
        for other, earlier in lines[:n]:
            if root(place) != root(other) and close_lines(line, earlier):
                first, second = sorted((root(place), root(other)))
                classes[second] = first
    assert found == {place[1:] for place in classes if root(place) != place}


def test_repeated_lines_go(spark):
    line = "this line of the text is long enough to count"
    texts = [f"{line}\nfirst own line", f"second\n{line.replace('long', 'lung')}", line, None, "", "short\nshort"]
    frame = spark.createDataFrame([(n, t, len(t or "")) for n, t in enumerate(texts)],
                                  "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in line_dedup.drop_repeats(frame).collect()}
    assert left == {0: texts[0], 1: "second", 3: None, 4: "", 5: "short\nshort"}
    assert line_dedup.drop_repeats(frame.limit(0)).count() == 0


def test_a_long_line_with_another_word_is_a_repeat(spark):
    line = " ".join(words(5, 40))
    changed = line.replace(words(5, 40)[20], "replaced", 1)
    frame = spark.createDataFrame([(1, line), (2, f"own\n{changed}"), (3, " ".join(words(6, 40)))],
                                  "doc_id long, text string")
    rows = storage.numbered(frame)
    found = line_dedup.line_repeats(rows).join(rows, "row").select("doc_id", "lines").collect()
    assert [(r.doc_id, [tuple(x) for x in r.lines]) for r in found] == [(2, [(1, len(changed), 1, 0)])]


def test_secrets_equal_plain_searches(docs):
    rows = docs.select("text", secret_scan.secret_spans(F.col("text")).alias("found")).collect()
    for row in rows:
        plain = [(m.start(), n, m.end(), rule.kind) for n, rule in enumerate(secret_scan.RULES)
                 for m in re.finditer(rule.pattern, row.text or "", re.A | re.I * rule.any_case)
                 if m.end(rule.group) - m.start(rule.group) >= rule.min_chars]
        assert [tuple(s) for s in row.found] == [(k, a, b) for a, _, b, k in sorted(plain)]
    masked = secret_scan.redact(docs).where("doc_id = 11").first()
    assert masked.text == "[SECRET]\" [SECRET] [SECRET]" and masked.n_chars == len(masked.text)


def test_packed_pieces_hold_every_id_once(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack(docs, file, sequence_tokens=256).toPandas()
    whole = rows.sort_values(["doc_id", "start"]).groupby("doc_id")["ids"].agg(b"".join)
    for number, text in enumerate(odd_texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(whole[number], "<u4").tolist() == ids
    rows = rows.sort_values(["sequence_id", "offset"])
    filled = rows.groupby("sequence_id")["length"]
    assert (filled.cumsum() - rows["length"] == rows["offset"]).all() and filled.sum().max() <= 256


def test_cuts_cost_no_more_than_any_others():
    draw = random.Random(5)
    for _ in range(50):
        places = np.cumsum([0] + draw.choices(range(1, 6), k=9))
        costs = np.array(draw.choices([0, 3], k=10))

        def cost(cuts, places=places, costs=costs):
            return sum(10 - places[b] + places[a] + costs[b] for a, b in zip(cuts, cuts[1:], strict=False))

        found = packing.choose_cuts(places, costs, 10)
        ways = [[0]]
        for way in ways:
            ways += [[*way, i] for i in range(way[-1] + 1, 10) if places[i] - places[way[-1]] <= 10]
        ends = [w for w in ways if w[-1] == found[-1]]
        assert cost(found) == min(map(cost, ends)) and places[-1] - places[found[-1]] <= 10


def test_resharding_moves_the_fewest_bytes(docs, tmp_path):
    flow = resharding.cheapest_flow({"a": 9, "b": 3}, {0: 6, 1: 6}, lambda old, new: int((old, new) not in (("a", 0), ("b", 1))))
    assert flow == {("a", 0): 6, ("a", 1): 3, ("b", 1): 3}
    rows = resharding.reshard(docs, "source", 3, str(tmp_path / "new")).collect()
    for row in rows:
        text = (odd_texts()[row.doc_id] or "").encode()
        assert (row["size"], row.text_crc32) == (len(text) + 1, zlib.crc32(text))
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_signatures_estimate_the_weighted_measure():
    gaps = []
    for seed in range(60):
        one = words(seed, 100) * (1 + seed % 3)
        other = one[:-(seed % 40) or None] + words(seed + 1000, seed % 20)
        a, b = " ".join(one), " ".join(other)
        found = bagminhash.signatures([a, b])
        gaps.append((found[0] == found[1]).mean() - bagminhash.likeness(a, b))
    assert abs(np.mean(gaps)) < 0.02


def test_near_duplicates_share_a_class(spark, docs):
    found = {r.doc_id: r.class_id for r in bagminhash.near_duplicates(docs).collect()}
    assert len(found) == len(odd_texts())
    assert found[0] == found[1] == 0 and found[5] == found[6] == 5 and found[9] == 7
    assert {found[n] for n in (10, 11, 12, 13)} == {10, 11, 12, 13}
    # A group whose members are all somewhat alike, but only some enough.
    base, rows = words(9, 100), []
    for n in range(60):
        text, draw = list(base), random.Random(n)
        for _ in range(draw.randrange(5)):
            text[draw.randrange(100)] = f"x{n}"
        rows.append((n, " ".join(text)))
    found = {r.doc_id: r.class_id for r in bagminhash.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for a, one in rows:
        for b, other in rows[:a]:
            assert found[a] == found[b] or bagminhash.likeness(one, other) < bagminhash.LEAST_LIKENESS


def test_near_duplicates_read_every_text_only_twice(spark):
    reads = spark.sparkContext.accumulator(0)
    base = words(9, 100)

    @F.udf("string")
    def text(n):
        reads.add(1)
        # Close to each other in threes, with some further apart in the same buckets.
        return " ".join([*words(n // 3, 60), *base[:n % 3 * 9]])

    docs = spark.range(60).select(F.col("id").alias("doc_id"), text("id").alias("text"))
    assert bagminhash.near_duplicates(docs).select("class_id").distinct().count() < 60
    assert reads.value <= 2 * 60


def test_word_scores_equal_plain_counting(spark):
    # Repeated and NULL ids, as a careless export makes them.
    ids = [None, None, 3, 3, *range(4, len(odd_texts()))]
    rows = list(zip(ids, odd_texts(), strict=True))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = ngram_lm.word_scores(docs, F.coalesce(F.col("doc_id"), F.lit(0)) != 7).collect()
    tokens = [(doc_id, (text or "").encode().lower().split() + [None]) for doc_id, text in rows]
    learnt = [own for doc_id, own in tokens if doc_id != 7]
    counts = Counter(w for own in learnt for w in own)
    pairs = Counter(p for own in learnt for p in zip([None, *own], own, strict=False))
    total = counts.total() + len(counts) + 1

    def near(n):
        level = math.floor(math.log(n) / math.log(ngram_lm.BASE) + 1e-9) if n else -1
        return 0 if level < 0 else 1 if level == 0 else ngram_lm.BASE ** (level + 0.5)

    def log_of(before, word):
        single = (near(counts[word]) + 1) / total
        if not counts[before]:
            return math.log10(single)
        joint = min(near(pairs[before, word]) / near(counts[before]), 1)
        return math.log10(ngram_lm.PAIR_WEIGHT * joint + (1 - ngram_lm.PAIR_WEIGHT) * single)

    expected = [(doc_id, len(own), sum(w in counts for w in own), counts.total(),
                 sum(math.log10((counts[w] + 1) / total) for w in own),
                 sum(log_of(*p) for p in zip([None, *own], own, strict=False))) for doc_id, own in tokens]
    order = lambda row: (row[0] or -1, row[1], row[4])
    for row, other in zip(sorted(found, key=order), sorted(expected, key=order), strict=True):
        assert row[:4] == other[:4] and row.base_score == pytest.approx(other[4])
        # The filter takes a few n-grams for more frequent than they are.
        assert abs(row.score - other[5]) <= 0.1 * row.n_tokens


def test_scores_without_texts_to_learn_from(spark, docs):
    rows = ngram_lm.word_scores(docs, F.lit(False)).collect()
    assert len(rows) == len(odd_texts())
    assert all(r.n_known == r.train_tokens == r.base_score == r.score == 0 for r in rows)
    assert ngram_lm.word_scores(docs.limit(0), F.lit(True)).count() == 0


def test_the_filter_has_room_for_every_count():
    draw = np.random.default_rng(3)
    keys = np.unique(draw.integers(0, 1 << 63, 60_000).astype("u8"))
    counts = draw.zipf(1.5, len(keys)).clip(max=1 << 40)
    held = ngram_lm.build_filter(keys, counts)
    found = ngram_lm.probe_levels(held, keys)
    levels = np.floor(np.log(counts) / np.log(ngram_lm.BASE) + 1e-9)
    assert (found >= levels).all() and (found > levels).mean() < 0.05
    assert (ngram_lm.probe_levels(held, keys + np.uint64(1)) >= 0).mean() < 0.05


def test_winnowing_finds_shared_passages(spark):
    shared = " ".join(words(4, winnowing.GRAM_WORDS + winnowing.WINDOW - 1))
    texts = [None, "", "a b", "a  b", *[" ".join(words(n, 50)) + f" {shared} " + " ".join(words(n + 9, 30))
                                        for n in (20, 40)]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.fingerprint for r in winnowing.fingerprint(frame).collect()}
    assert found[0] == found[1] == [] and found[2] == found[3] != []
    assert {p["hash"] for p in found[4]} & {p["hash"] for p in found[5]}


def test_quality_counts_and_outliers(spark, docs):
    rows = outliers.judge(docs).collect()
    assert len(rows) == len(odd_texts()) and not any(r.kept for r in rows if r.n_words < 20)
    assert next(r for r in rows if r.doc_id == 10).n_repeat_words == 500
    normal = [(n, " ".join(words(n, 80 + n)), "en", "s") for n in range(80)]
    junk = (99, " ".join(w + "#$%" for w in words(7, 100)), "en", "s")
    found = outliers.judge(spark.createDataFrame([*normal, junk], "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in found.where("not kept").collect()] == [99]


def test_rows_with_repeated_or_no_ids_are_judged_one_by_one(spark):
    # Ids as a careless export makes them.
    one, other, near = words(5, 200), words(6, 200), words(5, 200)
    near[100] = "x"
    texts = [one, other, other, near, words(8, 200), ["short"]]
    rows = [(i, " ".join(t), "en", "s") for i, t in zip([None, 4, 4, 2, None, 4], texts, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").coalesce(1)
    judged = {r.row: (r.doc_id, r.n_words, r.kept) for r in outliers.judge(docs).collect()}
    assert judged == {n: (row[0], len(t), len(t) > 1) for n, (row, t) in enumerate(zip(rows, texts, strict=True))}
    found = sorted(tuple(r) for r in bagminhash.near_duplicates(docs).select(
        "row", "class_id", "copy_of", "is_first").collect())
    assert found == [(0, 2, None, False), (1, 4, 4, True), (2, 4, 4, False), (3, 2, 2, True),
                     (4, None, None, True), (5, 4, 4, True)]
    kept = corpus_pipeline.keep_one_of_each(spark, corpus_pipeline.keep_good(spark, docs, ""), "")
    assert sorted(r.text for r in kept.collect()) == sorted(" ".join(texts[n]) for n in (1, 3, 4))


def test_pipeline_stages_keep_the_columns(spark, docs):
    for stage in (docs, docs.limit(0)):
        for _, run in corpus_pipeline.STAGES[:-1]:
            stage = run(spark, stage, "")
            assert stage.columns == docs.columns
        assert {"doc_id", "ids", "sequence_id"} <= set(corpus_pipeline.pack(spark, stage, "").columns)
        stage.count()
