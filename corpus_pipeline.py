"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and leaves nothing but its
result in the shared work folder. That result is written and read again, so a lost executor never sends the job back further
than the stage it is in.

Defined cases: a null or empty text fails the quality rules; repeated rows are near-duplicates
of each other, so one stays; extra columns pass through up to packing, whatever their
names; an empty table gives no sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm import near_dedup, packing, quality_rules, secret_scan, suffix_dedup
from tieout.llm.tables import free_name, read_table, release_shuffles, settled, stored


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of the edited texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    verdict = free_name(docs, "verdict")
    judged = lambda: quality_rules.judge(docs, read_table(spark, sf_dir, "labels"), verdict=verdict)
    return settled(lambda: judged().where(f"{verdict}.kept").drop(verdict), "good-texts")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return settled(lambda: near_dedup.drop_near_duplicates(docs), "distinct-texts")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    spans = free_name(docs, "removed")
    return settled(lambda: _recounted(suffix_dedup.remove_repeats(docs, spans=spans, whole=True).drop(spans)), "cut-texts")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return settled(lambda: _recounted(secret_scan.mask_secrets(docs)), "masked-texts")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", reject_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        release_shuffles(spark)
    return docs
