"""Reports over the text and vector tables of a folder, one function of (spark, folder) each.

Texts, ids and vectors themselves stay with the operators; a report gives counts,
positions and hashes, by which two runs or two systems can be compared. A report is
written when its function is called; the work tables behind it are then removed.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm import (
    byte_bpe, license_scan, line_dedup, near_dedup, packing, passage_dedup, pii_scan, quality_rules, resampling, secret_scan, suffix_dedup, vector_search,
)
from tieout.llm.tables import read_table, settled


Report = Callable[[SparkSession, str], DataFrame]


def _written(report: Report) -> Report:
    @wraps(report)
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return settled(lambda: report(spark, folder), report.__name__.replace("_", "-"))

    return run


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@_written
def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


@_written
def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents already have, in strings of 50 bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    length = F.aggregate(F.zip_with("removed.starts", "removed.ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda a, x: a + x)
    return suffix_dedup.remove_repeats(docs).select(
        "doc_id", F.col("removed.n_bytes").alias("n_bytes"), length.alias("n_removed"), F.size("removed.starts").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))


def _listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def _span_report(found: DataFrame, column: str, kinds: tuple[str, ...], base: int) -> DataFrame:
    count = lambda k: F.size(F.filter(column, lambda x: x["kind"] == k)).cast("long").alias(f"n_{kinds[k]}")
    sure = F.filter(column, lambda x: x["kind"] < base)
    return found.select("doc_id", *(count(k) for k in range(base)), F.sha2(_listed(sure, kinds), 256).alias("base_sha256"), _listed(F.col(column), kinds).alias("spans"))


@_written
def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    return _span_report(found, "secrets", tuple(k[0] for k in secret_scan.KINDS), secret_scan.BASE)


@_written
def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's byte-level token ids, and what they decode to."""
    ranks = byte_bpe.read_ranks(_vocabulary("byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokens = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


@_written
def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_scan.find_licenses(read_table(spark, folder, "documents"))


@_written
def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document is in."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


@_written
def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 4096 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json")).drop("ids")


@_written
def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return _span_report(pii_scan.find_personal_data(read_table(spark, folder, "documents")), "found", pii_scan.KINDS, pii_scan.BASE)


@_written
def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of 35 words or more that occur elsewhere."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return passage_dedup.remove_passages(docs).select("doc_id", "words.*", F.sha2("text", 256).alias("kept_sha256"))


@_written
def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures and whether the fixed and the learned rules keep it."""
    judged = quality_rules.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), carry=["doc_id"])
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
    return judged.select("doc_id", *(f"verdict.{c}" for c in fields))


@_written
def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document an earlier document already has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "lines.*", F.sha2("text", 256).alias("kept_sha256"))


@_written
def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like the benchmark texts, by rank, with the scores of all."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
