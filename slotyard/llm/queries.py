"""The operators applied to whole tables, one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotyard.llm import (bagminhash, license_scan, line_dedup, ngram_lm, outliers, packing, pieces,
                          resharding, secret_scan, vector_codes)
from slotyard.llm.storage import numbered, stored
from slotyard.session import new_run_dir
from slotyard.sources.tables import read_table

SHARDS = 8


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as digests."""
    model = _tokenizer("piece_bpe_32k.model")
    coded = _documents(spark, data_dir).select("doc_id", pieces.round_trip(F.col("text"), model).alias("coded"))
    ids = F.col("coded.ids")
    return coded.select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("coded.text", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each base kind, and where."""
    found = _documents(spark, data_dir).select(
        "doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]
    of_base = F.filter("found", lambda s: s["kind"].isin(base))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in base],
                        F.sha2(joined(of_base), 256).alias("base_sha256"), joined("found").alias("spans"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = packing.pack(_documents(spark, data_dir), _tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents moved from one shard for each source to eight shards of equal bytes."""
    path = f"{new_run_dir(spark, 'resharded_documents')}/documents"
    rows = resharding.reshard(_documents(spark, data_dir), "source", SHARDS, path)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return bagminhash.near_duplicates(_documents(spark, data_dir)).select("doc_id", "class_id", "copy_of")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return outliers.judge(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repeated lines and where each line first stands."""
    docs = numbered(_documents(spark, data_dir))
    repeats = line_dedup.line_repeats(docs)
    none = F.array().cast(repeats.schema["lines"].dataType)
    return docs.select("row", "doc_id").join(repeats, "row", "left").select(
        "doc_id", F.coalesce("lines", none).alias("repeats"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document; one in seven, by hash of its id, is held out.

    Documents without an id are learnt from.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = _documents(spark, data_dir)
    scores = ngram_lm.word_scores(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licenses, from phrases that name one and sentences that state one."""
    found = license_scan.scan(_documents(spark, data_dir))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places").cast("long").alias("first_word"),
                        F.array_max("places").cast("long").alias("last_word"),
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def vector_codes_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and error, and the total error of its label."""
    coded, books = vector_codes.compress(read_table(spark, data_dir, "embeddings"))
    coded = stored(coded.select("vec_id", "label", "code", "error"), "vector_codes")
    totals = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")),
                    "label_errors")
    return coded.join(totals, coded["label"].eqNullSafe(totals["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))
