"""Draw the documents that look most like a target, with just enough chance to stay varied.

Texts and target are bags of hashed n-grams. A bucket of n-grams that is more common in the
target than in the corpus speaks for a text, one that is rarer against it; the sum over a
text is its weight, the log of how much likelier the target is to say it. Gumbel noise on
the weights makes the highest scores a sample without replacement in proportion to them.

The gains of all buckets fit in one small array, so texts are scored where they are. The
k-th highest score is found without sorting: random pivots split the scored rows, exact
counts of what lies below, at and between them tell in which part the k-th is, and the next
round looks only there. Only the winners are sorted, to rank them.

Defined cases: a null or empty text has no n-grams and weight 0; texts of fewer than
``MIN_WORDS`` words are scored but never drawn; ties go to the smaller id, then to any of
the rows that repeat it; a null id comes first; with an empty target or corpus all counts are 0.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.ordering import numbered
from tieout.llm.tables import stored

BUCKETS, MIN_WORDS, PERCENT, PIVOTS = 10_000, 20, 5, 15
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # of UTF-8 in lower case: digits, letters and all that isn't ASCII


def buckets(text: bytes) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to three words."""
    words = WORD.findall(text.lower())  # of bytes, this changes A to Z only
    after = [b" " + w for w in words]
    one = list(map(zlib.crc32, words))
    two = list(map(zlib.crc32, after[1:], one))  # each goes on from the hash of the run before its last word
    three = list(map(zlib.crc32, after[2:], two))
    return len(words), np.array(one + two + three, np.int64) % BUCKETS


def _bodies(column: pa.Array) -> Iterator[bytes]:
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def bucket_counts(texts: DataFrame, text: str) -> np.ndarray:
    """How many n-grams of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for body in _bodies(batch.column(0)):
                total += np.bincount(buckets(body)[1], minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    rows = texts.select(F.col(f"`{text}`")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BUCKETS, np.int64)
    for r in rows:  # at most one row per bucket
        out[r["bucket"]] = r["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.astype(float), target.astype(float))], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gain: np.ndarray, doc_id: str, text: str, seed: int) -> DataFrame:
    """id, n_words, n_features, weight and score of every text."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for key, body in zip(ids, _bodies(batch.column(1))):
                n, found = buckets(body)
                weight = int(gain[found].sum())
                rows.append((n, len(found), weight, weight + noise(key, seed)))
            n, size, weight, total = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n, size, weight, total))], ["id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`")).mapInArrow(score, "id long, n_words long, n_features long, weight long, score long")


def _literal(key) -> Column:
    return F.struct(*(F.lit(v).cast("long").alias(c) for c, v in key.asDict().items()))


def smallest(rows: DataFrame, key: str, k: int) -> Column | None:
    """The k-th smallest of the distinct structs of long numbers in column ``key``, as a literal.

    Each round counts what lies below, at and between a few random pivots and goes on with
    the part that holds the k-th. With 15 pivots a round leaves about an eighth of the rows.
    """
    rows, turn = rows.select(key), 0
    if k < 1:
        return None
    while True:
        turn += 1
        pivots = [r[0] for r in rows.orderBy(F.xxhash64(key, F.lit(turn))).limit(PIVOTS).sort(key).collect()]
        marks = [_literal(p) for p in pivots]
        # 2i: between pivots i - 1 and i; 2i + 1: pivot i itself
        part = sum((F.when(F.col(key) > m, 2).when(F.col(key) == m, 1).otherwise(0) for m in marks), F.lit(0))
        counts = {r["part"]: r["n"] for r in rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
        for where in sorted(counts):
            if k <= counts[where]:
                break
            k -= counts[where]
        if where % 2:
            return marks[where // 2]
        if where:
            rows = rows.where(F.col(key) > marks[where // 2 - 1])
        if where // 2 < len(marks):
            rows = rows.where(F.col(key) < marks[where // 2])


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT, seed: int = 42, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per text: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, from 1, of those drawn.

    ``percent`` of the texts with ``min_words`` words or more are drawn.
    """
    gain = gains(bucket_counts(docs, text), bucket_counts(target, text))
    rows = scored(docs, gain, doc_id, text, seed).withColumn("row", F.monotonically_increasing_id())
    # negative scores put the highest first; the row number tells apart rows that repeat an id
    rows = stored(rows.withColumn("key", F.struct((-F.col("score")).alias("score"), F.col("id"), F.col("row"))), "scored-texts")
    able = rows.where(F.col("n_words") >= min_words)
    last = smallest(able, "key", able.count() * percent // 100)
    drawn = able.where(F.lit(False) if last is None else F.col("key") <= last).select("key", "row")
    ranks = numbered(drawn, ["key"], "place").select("row", (F.col("place") + 1).alias("rank"))
    return rows.join(ranks, "row", "left").select(F.col("id").alias(doc_id), "n_features", "weight", "score", "rank")
