"""Quality rules by robust multivariate outliers.

Counts of words, symbols and repetitions are taken over each whole text. Fixed
rules reject texts that are very short or mostly repeat themselves. Among the
rest, documents are compared with others of their language and source: minimum
covariance determinant estimates give the centre and spread of the bulk, and a
document whose statistics lie too far from it by Mahalanobis distance is
rejected.

Estimation: each group starts from its medians and median deviations. A
concentration step takes the ``BULK`` share of documents nearest to the current
centre and re-estimates from them, which never raises the determinant of the
covariance. ``STEPS`` of them run from two starts, one ignoring and one using
the correlation of all documents, and the smaller determinant wins. Every step
is an aggregate over a small table of statistics, combined before its shuffle,
so a source with a third of all documents is no burden to one task.

Groups of fewer than ``LEAST_DOCS`` documents are pooled by language, and small
languages together. If even that pool is small, its documents are kept unless a
fixed rule rejects them. NULL texts have no words; NULL languages and sources
are groups like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotyard.llm.storage import numbered, stored

# Space and the five control characters that count as white space.
_SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

LEAST_DOCS = 50
BULK = 0.75
STEPS = 3
# Chi-squared distribution with four degrees of freedom: its median, which puts distances on
# scale, and the value that one in a hundred million exceeds.
CHI2_MEDIAN, CHI2_CUT = 3.357, 42.7

# What is compared, and the least spread each can have: most texts have no symbols or repeated
# lines at all, and tiny differences from zero must not count as far away.
FEATURES = {
    "log_words": 0.5,
    "log_word_length": 0.05,
    "symbol_share": 0.02,
    "repeat_share": 0.05,
}


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts over each whole text (words, symbols, repeated lines and words) of numbered ``docs``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, _SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    counted = docs.select("row", "doc_id", "lang", "source", text.alias("text"),
                          words.alias("words"), lines.alias("lines"))
    n = F.size("words")
    hashed = counted.select(
        "row", "doc_id", "lang", "source", n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("word_hashes"))
    n = F.size("word_hashes")
    window = lambda i: F.xxhash64(*[F.get("word_hashes", i + k) for k in range(WINDOW_WORDS)])
    windows = hashed.withColumn("windows", F.when(
        n >= WINDOW_WORDS, F.transform(F.sequence(F.lit(0), n - WINDOW_WORDS), window)))
    # Windows in order of hash, only for texts in which one occurs again.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ranked = windows.drop("word_hashes").withColumn("ranked", F.when(repeats, F.array_sort(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    same = lambda x, i: F.coalesce(F.get("ranked", i)["hash"] == x["hash"], F.lit(False))
    again = F.transform(F.filter("ranked", lambda x, i: same(x, i - 1) | same(x, i + 1)),
                        lambda x: x["at"])
    # Each window adds the words that the one before it left uncovered.
    covered = F.aggregate(
        F.array_sort(again), F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("words")),
        lambda done, at: F.struct(at.alias("last"), (
            done["words"] + F.least(F.lit(WINDOW_WORDS), at - done["last"])).alias("words")))
    return ranked.select("row", "doc_id", "lang", "source", "n_words", "word_chars",
                         "n_symbols", "n_dup_lines", F.coalesce(covered["words"], F.lit(0)).cast("long")
                         .alias("n_repeat_words"))


def fails_fixed_rules() -> Column:
    return ((F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))


def _features() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {"log_words": F.log(words), "log_word_length": F.log(chars / words),
            "symbol_share": F.sqrt(F.col("n_symbols") / chars),
            "repeat_share": F.col("n_repeat_words") / words}


def _grouped(stats: DataFrame) -> DataFrame:
    """``stats`` with the group each row is compared in: language and source, or a pool."""
    keyed = (stats.withColumn("by_lang", F.to_json(F.struct("lang")))
             .withColumn("by_source", F.to_json(F.struct("lang", "source"))))
    sizes = keyed.groupBy("by_lang", "by_source").agg(F.count(F.lit(1)).alias("docs"))
    own = F.col("docs") >= LEAST_DOCS
    pools = sizes.groupBy("by_lang").agg(F.sum(F.when(~own, F.col("docs"))).alias("pooled"))
    groups = sizes.join(pools, "by_lang").select("by_source", F.when(own, F.col("by_source"))
                                                 .when(F.col("pooled") >= LEAST_DOCS, F.col("by_lang"))
                                                 .otherwise("all").alias("group"))
    return keyed.join(groups, "by_source")


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def _moments(x: Column) -> list[Column]:
    """Mean and covariance of the feature vector ``x`` as aggregates, spreads at their floor or above."""
    floors = list(FEATURES.values())
    return [F.array(*[F.avg(x[i]) for i in range(len(floors))]).alias("centre"),
            F.array(*[F.coalesce(F.covar_pop(x[i], x[j]), F.lit(0.0))
                      + (floors[i] ** 2 if i == j else 0.0) for i, j in _pairs()]).alias("cov")]


def _factor(estimates: DataFrame) -> DataFrame:
    """Adds the Cholesky factor of ``cov``, row by row, and the logarithm of its determinant."""
    at = {pair: n for n, pair in enumerate(_pairs())}
    for i, j in _pairs():
        below = sum((F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}") for k in range(j)), F.lit(0.0))
        rest = F.col("cov")[at[i, j]] - below
        estimates = estimates.withColumn(f"_l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12)))
                                         if i == j else rest / F.col(f"_l{j}{j}"))
    names = [f"_l{i}{j}" for i, j in _pairs()]
    return (estimates.withColumn("factor", F.array(*names))
            .withColumn("log_det", sum(2 * F.log(f"_l{i}{i}") for i in range(len(FEATURES))))
            .drop(*names))


def _distance(x: Column) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre``, by forward substitution."""
    at = {pair: n for n, pair in enumerate(_pairs())}
    solved: list[Column] = []
    for i in range(len(FEATURES)):
        rest = x[i] - F.col("centre")[i]
        for k in range(i):
            rest = rest - F.col("factor")[at[i, k]] * solved[k]
        solved.append(rest / F.col("factor")[at[i, i]])
    return sum((z * z for z in solved), F.lit(0.0))


def estimate_groups(stats: DataFrame) -> DataFrame:
    """Per group: centre, factor of the covariance and scale of the distances of its bulk.

    ``stats`` has one row per document with ``group`` and the feature vector ``x``.
    """
    n = len(FEATURES)
    median = lambda c: F.percentile_approx(c, F.lit(0.5), F.lit(1000))
    middle = stored(stats.groupBy("group").agg(
        F.array(*[median(F.col("x")[i]) for i in range(n)]).alias("centre")), "group_medians")
    spread = [F.pow(1.4826 * median(F.abs(F.col("x")[i] - F.col("centre")[i])), 2)
              + list(FEATURES.values())[i] ** 2 for i in range(n)]
    apart = (stats.join(middle, "group").groupBy("group")
             .agg(F.first("centre").alias("centre"), F.array(*[
                 spread[i] if i == j else F.lit(0.0) for i, j in _pairs()]).alias("cov"))
             .withColumn("start", F.lit("apart")))
    joint = stats.groupBy("group").agg(*_moments(F.col("x"))).withColumn("start", F.lit("joint"))
    current = stored(_factor(apart.unionByName(joint)), "group_starts")
    for _ in range(STEPS):
        measured = stats.join(current, "group").select("group", "start", "x", _distance(F.col("x"))
                                                       .alias("distance"))
        limits = measured.groupBy("group", "start").agg(
            F.percentile_approx("distance", F.lit(BULK), F.lit(1000)).alias("limit"))
        limits = stored(limits, "group_limits")
        bulk = measured.join(limits, ["group", "start"]).where(F.col("distance") <= F.col("limit"))
        current = stored(_factor(bulk.groupBy("group", "start").agg(*_moments(F.col("x")))),
                         "group_estimates")
    best = current.groupBy("group").agg(
        F.min_by(F.struct("centre", "factor"), F.struct("log_det", "start")).alias("best"))
    best = best.select("group", "best.centre", "best.factor")
    scale = stats.join(best, "group").groupBy("group").agg(
        (F.percentile_approx(_distance(F.col("x")), F.lit(0.5), F.lit(1000)) / CHI2_MEDIAN)
        .alias("scale"), F.count(F.lit(1)).alias("group_docs"))
    return stored(best.join(scale, "group"), "group_scales")


def judge(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its counts, ``base_failed``, ``distance`` (NULL if not compared) and ``kept``.

    ``row`` is the number that ``numbered`` gives; repeated and NULL ids are rows like any other.
    """
    counts = stored(text_counts(numbered(docs)).withColumn("base_failed", fails_fixed_rules()), "text_counts")
    passed = counts.where(~F.col("base_failed")).select(
        "row", "lang", "source", F.array(*[c.cast("double") for c in _features().values()]).alias("x"))
    passed = stored(_grouped(passed).select("row", "group", "x"), "text_features")
    judged = passed.join(estimate_groups(passed), "group").select(
        "row", F.when(F.col("group_docs") >= LEAST_DOCS, _distance(F.col("x"))
                         / F.greatest(F.col("scale"), F.lit(1.0))).alias("distance"))
    return (counts.join(judged, "row", "left")
            .withColumn("kept", ~F.col("base_failed")
                        & (F.coalesce(F.col("distance"), F.lit(0.0)) <= CHI2_CUT)))
