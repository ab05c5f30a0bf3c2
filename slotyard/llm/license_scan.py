"""Licenses that texts name or quote, by an exact set-similarity join with templates.

A template is a sentence that states a license. A text block is a stretch of twice
as many words as the template has, and blocks overlap by half, so a quoted sentence
lies whole in one of them. A block meets a template if it contains ``LEAST_SHARE`` of
the template's distinct words at least.

All template words are put in one order, those rarest in the whole corpus first. Of a
template's words in that order, a block that meets it must contain one of the first few
(the prefix), because those after it are too few. So only places of
prefix words are joined with the templates. Blocks with too few template words
(length) or with too few of them from that word on (position) are left out, and the
words of the rest are counted.

Besides, phrases that name a license are found where their words stand consecutively.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. NULL
texts have none. Each row is scanned for itself, so repeated and NULL ids do no harm.
"""

from __future__ import annotations

import math
import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotyard.llm.storage import stored

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEAST_SHARE = 0.9

# Phrases that name a license, and its label.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

# Sentences with which authors put their work under a license, and the license's label.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)


def text_words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def phrase_places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand consecutively, counted in words from 0."""
    parts, none = phrase.split(), F.array().cast("array<int>")
    all_there = F.lit(True)
    for part in parts:
        all_there = all_there & F.array_contains(words, part)

    def stands_at(place: Column) -> Column:
        same = F.lit(True)
        for n, part in enumerate(parts):
            same = same & (F.get(words, place + n) == part)
        return same

    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), stands_at)
    return F.when(all_there, places).otherwise(none)


def _words(text: str) -> list[str]:
    lowered = text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return [word for word in re.split(NOT_WORD, lowered) if word]


def rarest_first(texts: DataFrame, words: set[str]) -> list[str]:
    """``words`` by how often all texts (column ``text``) use them; ties by the word itself."""
    wanted = texts.sparkSession.range(1).select(F.explode(F.lit(sorted(words))).alias("word"))
    counts = (texts.select(F.explode(text_words(F.col("text"))).alias("word"))
              .join(F.broadcast(wanted), "word").groupBy("word").count())
    # One row for each template word at most.
    found = {row["word"]: row["count"] for row in counts.collect()}
    return sorted(words, key=lambda word: (found.get(word, 0), word))


def _prefixes(spark, templates, order: list[str], least_share: float) -> DataFrame:
    """A row for each prefix word of each template, with the word's place among the template's."""
    rows = []
    for label, text in templates:
        words = _words(text)
        distinct = sorted(set(words), key=order.index)
        need = math.ceil(least_share * len(distinct))
        rows += [F.struct(F.lit(distinct[place]).alias("word"), F.lit(place).alias("place"),
                          F.lit(distinct).alias("template"), F.lit(need).alias("need"),
                          F.lit(len(words)).alias("step"), F.lit(label).alias("label"))
                 for place in range(len(distinct) - need + 1)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def template_blocks(texts: DataFrame, order: list[str], templates=TEMPLATES,
                    least_share: float = LEAST_SHARE) -> DataFrame:
    """Rows (key, label, first_word, share) for every block that meets a template.

    ``texts`` has rows (key, words). A block found from several of its words comes several times.
    """
    prefixes = _prefixes(texts.sparkSession, templates, order, least_share)
    places = texts.select("key", "words", F.posexplode("words").alias("at", "word"))
    own = F.floor(F.col("at") / F.col("step"))
    blocks = (places.join(F.broadcast(prefixes), "word")
              .withColumn("number", F.explode(F.array(own, own - 1)))
              .withColumn("first_word", F.col("number") * F.col("step"))
              .where("first_word >= 0")
              .withColumn("block", F.slice("words", (F.col("first_word") + 1).cast("int"), F.col("step") * 2))
              # In the common order, since that is the order of the first array.
              .withColumn("known", F.array_intersect(F.lit(order), "block")))
    before = F.array_position("known", F.col("word")) - 1
    within_reach = (F.least("place", before) + 1 + F.least(
        F.size("template") - F.col("place") - 1, F.size("known") - before - 1) >= F.col("need"))
    shared = F.size(F.array_intersect("template", "block"))
    return (blocks.where((F.size("known") >= F.col("need")) & within_reach)
            .withColumn("shared", shared).where("shared >= need")
            .select("key", "label", "first_word", (F.col("shared") / F.size("template")).alias("share")))


def scan(docs: DataFrame, templates=TEMPLATES, phrases=PHRASES, least_share: float = LEAST_SHARE) -> DataFrame:
    """Each document's licenses: ``doc_id``, ``n_words``, the ``places`` of phrases, and the labels.

    ``phrase_labels`` are those of phrases, ``labels`` all; ``score`` is the highest share of a
    template's words in one block that meets it, or 0.
    """
    texts = docs.select("doc_id", "text")
    order = rarest_first(texts, {word for _, text in templates for word in _words(text)})
    rare = _prefixes(docs.sparkSession, templates, order, least_share).select("word").distinct()
    rare_words = [row["word"] for row in rare.collect()]
    words = F.col("words")
    found = [phrase_places(words, phrase) for phrase, _ in phrases]
    named = F.array(*[F.when(F.size(f"places_{n}") > 0, label) for n, (_, label) in enumerate(phrases)])
    rows = (texts.select("doc_id", text_words(F.col("text")).alias("words"))
            .select("*", *[places.alias(f"places_{n}") for n, places in enumerate(found)])
            .select(F.monotonically_increasing_id().alias("key"), "doc_id", F.size(words).cast("long").alias("n_words"),
                    F.array_sort(F.concat(*[f"places_{n}" for n in range(len(phrases))])).alias("places"),
                    F.array_sort(F.array_distinct(F.array_compact(named))).alias("phrase_labels"),
                    F.when(F.arrays_overlap(words, F.lit(rare_words)), words).alias("words")))
    # Written once, so that every later step sees the same keys.
    rows = stored(rows, "license_words")
    met = template_blocks(rows.where("words IS NOT NULL").select("key", "words"), order, templates, least_share)
    by_row = stored(met.groupBy("key").agg(F.collect_set("label").alias("quoted"), F.max("share").alias("share")),
                    "license_blocks")
    none = F.array().cast("array<string>")
    return rows.drop("words").join(by_row, "key", "left").select(
        "doc_id", "n_words", "places", "phrase_labels",
        F.array_sort(F.array_union("phrase_labels", F.coalesce("quoted", none))).alias("labels"),
        F.coalesce("share", F.lit(0.0)).alias("score"))
