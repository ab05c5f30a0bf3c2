"""Near-duplicate lines by an exact edit join.

Equal lines are repeats, whatever their length. From ``LEAST_CHARS`` characters on, a line
also repeats another one from which ``MAX_EDITS`` edits separate it: edits of words if
both lines are long, of characters otherwise. So a long line stays a repeat
with two words replaced, and a short one with two letters changed.

A line is cut into a first, a middle and a last segment, whose sizes are the same for all lines of
about its length. If two edits change the first and the last one, the middle one stays as it was and
moves by one place at most. So close lines always share the hash of one segment, if that of the
middle one is also taken a place further on. Lines that meet are verified by a banded, bit-parallel
edit distance.

The text of each distinct line is shuffled and stored once. After that only hashes are shuffled, and
most of them belong to one line and go no further.

Equal or close lines, directly or through others, form a class; its first line by document
id, row and place stays and the others are repeats. Lines without any word are left
alone. NULL texts have no lines. Documents with NULL or repeated ids are told apart by
their rows (see ``numbered``).
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotyard.llm.linking import linked_classes, shared_buckets
from slotyard.llm.storage import numbered, stored

# The segments of a line (see ``_segment_keys``) are chosen for this number.
MAX_EDITS = 2
# Shorter lines are repeats only if they are equal.
LEAST_CHARS = 30
# Two lines of this many characters and words are compared by words.
LONG_CHARS, LONG_WORDS = 160, 12
# Lines whose numbers of units lie in one range of this width are cut into segments of the same size.
LENGTH_STEP = 6
# Groups of units by which the lines of a large bucket are told apart (see ``unit_marks``).
GROUPS = 2 * MAX_EDITS + 2


def _segment_keys(lines: DataFrame, fewest: int, part: Callable[[Column, Column], Column]) -> DataFrame:
    """Rows (id, length, bucket) for lines (``id, units, length``) of ``fewest`` units or more.

    ``part`` gives units by place (from 1) and number.
    """
    # Close lines can lie on both sides of a bound between ranges, so the longer one also counts to the range below.
    length = F.col("length")
    start = length - length % LENGTH_STEP
    below = (length % LENGTH_STEP < MAX_EDITS) & (start > fewest)
    ranges = F.when(below, F.array(start, start - LENGTH_STEP)).otherwise(F.array(start))
    placed = lines.select("*", F.explode_outer(ranges).alias("least")).select(
        "*", F.floor(F.col("least") / 3).cast("int").alias("size"))
    size = F.col("size")
    middle = F.col("least") - 2 * size
    parts = [(0, part(F.lit(1), size)), (1, part(length - size + 1, size)),
             (2, part(size + 1, middle)), (2, part(size + 2, middle))]
    keys = [F.xxhash64(F.col("least") * 3 + number, text) for number, text in parts]
    # A plain explode would compute the keys twice, to filter lines without any.
    return placed.select("id", "length", F.explode_outer(F.array(*keys)).alias("bucket"))


def _compared_by(chars: Column, n: Column) -> tuple[Column, Column]:
    """Whether a line of so many characters and words may be compared by characters, and by words.

    A line just above a bound is also compared with those just below it.
    """
    by_char = (chars >= LEAST_CHARS) & ((chars < LONG_CHARS + MAX_EDITS) | (n < LONG_WORDS + MAX_EDITS))
    return by_char, (chars >= LONG_CHARS) & (n >= LONG_WORDS)


def index_keys(lines: DataFrame) -> DataFrame:
    """Rows (id, length, bucket): where each line (``id, line``) meets those that may be close to it."""
    chars, n = F.length("line"), F.size(F.split("line", " "))
    by_char, by_word = _compared_by(chars, n)
    # Words and lengths are columns of their own, so that a line is split once and not wherever they are used.
    by_chars = lines.where(by_char).select("id", F.col("line").alias("units"), chars.alias("length"))
    by_words = lines.where(by_word).select("id", F.split("line", " ").alias("units")).select("*", F.size("units").alias("length"))
    return _segment_keys(by_chars, LEAST_CHARS, lambda at, size: F.substring("units", at, size)).union(
        _segment_keys(by_words, LONG_WORDS, lambda at, size: F.array_join(F.slice("units", at, size), "\n")))


def word_edits(one: Column, other: Column) -> Column:
    """Edit distance of two arrays of words, NULL beyond ``MAX_EDITS``.

    For each number of edits a mask tells which prefixes of ``one`` that many edits turn into
    the words of ``other`` read so far. A mask has a bit for each difference in length within reach.
    """
    reach = range(-MAX_EDITS, MAX_EDITS + 1)
    edits = range(MAX_EDITS + 1)
    first = F.struct(F.lit(0).alias("at"), *[F.lit(((2 << k) - 1) << MAX_EDITS).alias(f"m{k}") for k in edits])

    def read(state: Column, word: Column) -> Column:
        same = F.lit(0)
        for apart in reach:
            same = same + F.when(F.get(one, state["at"] + apart) == word, 1 << (apart + MAX_EDITS)).otherwise(0)
        masks = [state["m0"].bitwiseAND(same)]
        for k in edits[1:]:
            before = state[f"m{k - 1}"]
            # A word is the same or replaced, one of ``other`` is new, or one of ``one`` is gone.
            masks.append(state[f"m{k}"].bitwiseAND(same).bitwiseOR(before).bitwiseOR(F.shiftright(before, 1))
                         .bitwiseOR(F.shiftleft(masks[-1], 1).bitwiseAND((2 << (2 * MAX_EDITS)) - 1)))
        return F.struct((state["at"] + 1).alias("at"), *[mask.alias(f"m{k}") for k, mask in enumerate(masks)])

    apart = F.size(one) - F.size(other)
    bit = F.element_at(F.array(*[F.lit(1 << (d + MAX_EDITS)) for d in reach]), apart + MAX_EDITS + 1)
    found = lambda last: F.coalesce(*[F.when(last[f"m{k}"].bitwiseAND(bit) != 0, k) for k in edits])
    return F.when(F.abs(apart) <= MAX_EDITS, F.aggregate(other, first, read, found))


def edits(one: Column, other: Column) -> Column:
    """Edit distance of two lines in the units that suit both, NULL beyond ``MAX_EDITS``."""
    # An array of one, so that the lines are split once and not for each word compared.
    both = F.array(F.struct(F.split(one, " ").alias("one"), F.split(other, " ").alias("other")))
    by_word = F.transform(both, lambda words: F.when(
        F.least(F.size(words["one"]), F.size(words["other"])) >= LONG_WORDS,
        # -1 stands for too many, NULL for too few words.
        F.coalesce(word_edits(words["one"], words["other"]), F.lit(-1))))[0]
    by_char = F.call_function("levenshtein", one, other, F.lit(MAX_EDITS))
    long = F.least(F.length(one), F.length(other)) >= LONG_CHARS
    found = F.coalesce(F.when(long, by_word), by_char)
    return F.when(found >= 0, found)


def _lines(rows: DataFrame) -> DataFrame:
    """Every line with a word: its document, its place from 0, and the hash that stands for its text."""
    return (rows.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .where(F.rlike("line", F.lit(r"\S"))).withColumn("id", F.xxhash64("line")))


def word_parity(line: Column) -> Column:
    """64 bits, each telling whether an odd number of the line's words falls to it.

    An edit changes few of them (see ``_may_be_close``). So they keep most lines apart that share a
    segment but differ too much.
    """
    bit = lambda word: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(word), F.lit(64)).cast("int"))
    return F.aggregate(F.split(line, " "), F.lit(0).cast("bigint"), lambda bits, word: bits.bitwiseXOR(bit(word)))


def _sketch(line: Column) -> Column:
    return F.struct(word_parity(line).alias("bits"), F.length(line).alias("chars"), F.size(F.split(line, " ")).alias("n"))


def _may_be_close(one: Column, other: Column) -> Column:
    """False only for lines, given by their sketches, that more than ``MAX_EDITS`` edits separate."""
    apart = F.bit_count(one["bits"].bitwiseXOR(other["bits"]))
    long = (F.least(one["chars"], other["chars"]) >= LONG_CHARS) & (F.least(one["n"], other["n"]) >= LONG_WORDS)
    # A word replaced changes two bits, and one added or gone, which also changes the length, one bit.
    by_word = 2 * MAX_EDITS - F.abs(one["n"] - other["n"])
    # A space that goes makes one word of two, so an edit of characters can touch three words.
    by_char = F.when(F.abs(one["chars"] - other["chars"]) <= MAX_EDITS, 3 * MAX_EDITS).otherwise(-1)
    return apart <= F.when(long, by_word).otherwise(by_char)


def unit_marks(lines: DataFrame) -> DataFrame:
    """Rows (id, units) for lines (``id, line``): what tells the lines of a large bucket apart.

    The units of a line, words or characters, are dealt to ``GROUPS`` groups by their hash, and
    ``marks`` has ten bits for the units of each group. An edit changes two groups at most, that of the
    old unit and that of the new one. ``p0`` to ``p3`` have the parity of each of 256 sets of units.
    """
    by_char, by_word = _compared_by(F.length("line"), F.size(F.split("line", " ")))
    hashed = lambda mark: F.transform(F.split("line", mark), lambda unit: F.xxhash64(unit))
    units = lines.where(by_char).select("id", F.lit(0).alias("kind"), hashed("").alias("units")).union(
        lines.where(by_word).select("id", F.lit(1), hashed(" ")))
    group = lambda number: F.filter("units", lambda unit: F.pmod(unit, F.lit(GROUPS)) == number)
    marks = F.lit(0).cast("bigint")
    for number in range(GROUPS):
        marks = marks.bitwiseOR(F.shiftleft(F.xxhash64(group(number)).bitwiseAND(1023), 10 * number))
    bit = lambda unit: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(unit, 20).bitwiseAND(63).cast("int"))
    parity = lambda part: F.aggregate(
        F.filter("units", lambda unit: F.shiftright(unit, 30).bitwiseAND(3) == part), F.lit(0).cast("bigint"),
        lambda bits, unit: bits.bitwiseXOR(bit(unit)))
    return units.select("id", F.struct("kind", F.size("units").alias("n"), marks.alias("marks"),
                                       *[parity(k).alias(f"p{k}") for k in range(4)]).alias("units"))


def _few_units_apart(one: Column, other: Column) -> Column:
    """False only for lines, given by their ``units``, that more than ``MAX_EDITS`` edits separate."""
    apart = sum((F.bit_count(one[f"p{k}"].bitwiseXOR(other[f"p{k}"])) for k in range(4)), F.abs(one["n"] - other["n"]))
    return apart <= 2 * MAX_EDITS


def bucket_pairs(members: DataFrame) -> DataFrame:
    """Pairs (one, other) of different classes in a bucket that may be close; misses none that are.

    ``members`` has rows (bucket, id, class_id, units). ``MAX_EDITS`` edits leave some groups of units as they
    were, so close lines meet under the marks of one choice of such groups. Variants of one line with
    more edits between them rarely do, however many there are.
    """
    choices = [sum(1023 << 10 * number for number in groups)
               for groups in combinations(range(GROUPS), GROUPS - 2 * MAX_EDITS)]
    placed = members.select("*", F.posexplode(F.array(*[F.lit(mask).cast("bigint") for mask in choices])).alias("choice", "mask")
                            ).select("id", "class_id", "units", "choice", F.xxhash64(
                                "bucket", "units.kind", "choice", F.col("units.marks").bitwiseAND(F.col("mask"))).alias("key"))
    one, other = placed.alias("o"), placed.alias("p")
    differ = F.col("o.units.marks").bitwiseXOR(F.col("p.units.marks"))
    # Each pair counts under the first choice that suits it only.
    first = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(mask).cast("bigint")) == 0, number)
                         for number, mask in enumerate(choices)])
    return one.join(other, (F.col("o.key") == F.col("p.key")) & (F.col("o.class_id") < F.col("p.class_id"))
                    & _few_units_apart(F.col("o.units"), F.col("p.units")) & (first == F.col("o.choice"))
                    ).select(F.col("o.id").alias("one"), F.col("p.id").alias("other"))


def _close_lines(lines: DataFrame) -> DataFrame:
    """Rows (id, class_id) for every line that is close to another one. ``lines`` are distinct."""
    by_length = Window.partitionBy("bucket").orderBy("length", "id")
    near = lambda other: (other["id"] != F.col("id")) & (F.abs(other["length"] - F.col("length")) <= MAX_EDITS)
    line = F.struct("id", "length")
    placed = index_keys(lines.where(F.length("line") >= LEAST_CHARS)).select(
        "bucket", "id", "length", F.lag(line).over(by_length).alias("before"), F.lead(line).over(by_length).alias("after"))
    # Most buckets hold one line, or lines of other lengths, and end here.
    members = stored(placed.where(near(F.col("before")) | near(F.col("after"))).select("bucket", "id").distinct(), "line_keys")
    texts = stored(lines.join(members.select("id").distinct(), "id", "left_semi")
                   .select("id", "line", _sketch(F.col("line")).alias("sketch")), "indexed_lines")
    sketches = texts.select("id", "sketch")

    def close(pairs: DataFrame) -> DataFrame:
        likely = (pairs.join(sketches.toDF("a", "one"), "a").join(sketches.toDF("b", "other"), "b")
                  .where(_may_be_close(F.col("one"), F.col("other"))).select("a", "b"))
        both = (likely.join(texts.select(F.col("id").alias("a"), F.col("line").alias("one")), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("line").alias("other")), "b"))
        return both.where(edits(F.col("one"), F.col("other")).isNotNull())

    def candidates(rest: DataFrame) -> DataFrame:
        units = unit_marks(texts.join(rest.select("id").distinct(), "id", "left_semi"))
        return bucket_pairs(rest.join(stored(units, "line_units"), "id"))

    return linked_classes(shared_buckets(members), close, candidates)


def line_repeats(rows: DataFrame) -> DataFrame:
    """Rows (row, lines): the repeats in each document that has any. ``rows`` come from ``numbered``.

    ``lines`` has the place of each repeat (from 0), its number of characters, and where the
    line it repeats stands.
    """
    lines = _lines(rows)
    place = F.struct("doc_id", "row", "at")
    distinct = stored(lines.groupBy("id").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"),
                                              F.first("line").alias("line")), "distinct_lines")
    named = stored(distinct.drop("line").join(_close_lines(distinct.select("id", "line")), "id", "left")
                   .where("copies > 1 OR class_id IS NOT NULL")
                   .withColumn("class_id", F.coalesce("class_id", "id")), "repeated_lines")
    kept = named.groupBy("class_id").agg(F.min("first").alias("kept"), F.sum("copies").alias("copies"))
    of = stored(named.join(kept.where("copies > 1").drop("copies"), "class_id").select("id", "kept"), "first_lines")
    return (lines.select("row", "at", "id", F.length("line").alias("chars")).join(of, "id")
            .where((F.col("row") != F.col("kept.row")) | (F.col("at") != F.col("kept.at")))
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                "at", "chars", F.col("kept.doc_id").alias("of_doc_id"), F.col("kept.at").alias("of_at"))))
                .alias("lines")))


def drop_repeats(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` without repeated lines of ``least_chars`` characters or more; documents of which
    nothing else is left go.

    ``n_chars`` follows the new text. Documents without such repeats stay as they are.
    """
    rows = numbered(docs)
    repeats = stored(line_repeats(rows).select("row", F.filter("lines", lambda line: line["chars"] >= least_chars)
                                               ["at"].alias("_repeats")).where(F.size("_repeats") > 0), "line_repeats")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains("_repeats", at)),
                        "\n")
    changed = F.col("_repeats").isNotNull()
    return (rows.join(repeats, "row", "left").withColumn("_text", F.when(changed, left))
            .where(~changed | F.rlike("_text", F.lit(r"\S")))
            .withColumn("n_chars", F.when(changed, F.length("_text").cast("long")).otherwise(F.col("n_chars")))
            .withColumn("text", F.coalesce("_text", "text")).select(*docs.columns))
