"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, and returns documents with the same columns; the last returns
the pieces of the sequences.

    python -c "import corpus_pipeline as c, slotyard.session as s; c.run(s.build_session(), '/data').show()"
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotyard.llm import bagminhash, line_dedup, outliers, packing, secret_scan
from slotyard.llm.storage import numbered, stored
from slotyard.sources.tables import read_table


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``chosen`` names by number, whatever their ids are."""
    chosen = chosen.select(F.col("row").alias("_chosen_row"))
    return numbered(docs, "_chosen_row").join(chosen, "_chosen_row", "left_semi").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return _only(docs, outliers.judge(docs).where("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that already stand in an earlier place."""
    return line_dedup.drop_repeats(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each class of near duplicates."""
    return _only(docs, bagminhash.near_duplicates(docs).where("is_first"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a mask in place of each secret."""
    return secret_scan.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_each),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table of a data folder on."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
