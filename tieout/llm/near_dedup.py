"""Near-duplicate texts by ProbMinHash.

A text is a set of its five-word shingles. Each shingle sends arrivals of a Poisson
process with its weight as rate to random registers, and a register keeps the shingle
that arrived first. All weigh the same, however often a text repeats them, as in the
similarity that decides: two texts agree in a register with a probability that is the
Jaccard similarity of their sets. A shingle stops once its next arrival is later than every
register's, so most send one or two.

1. Texts with the same words are one text from here on.
2. Texts that agree in a whole band of registers are candidates. In each bucket,
   every text is compared with the one that shares the most bands with others:
   in a group of edited copies that is the original, the bucket's centre.
3. Two texts that a centre leaves in different groups may still be linked. What they
   share then lies partly outside the centre, so they have a shingle in common that
   the centre lacks: such shingles are the buckets of the next round, but the texts of a
   bucket that has only a few are compared with each other at once. What counts as few
   doubles each round, while the texts left about halve. Texts that are
   mostly a part of the centre need not, so those of fitting lengths are compared with
   each other. Rounds end when no centre has texts of different groups. So no candidate
   link between groups is lost, without all pairs.
4. A link is kept if the exact Jaccard similarity of the shingle sets reaches the
   threshold; connected texts are a group.

Words are runs of letters, digits and underscores, compared in lower case.
Defined cases: texts of one to four words have one shingle, all their words; texts
without words are compared by their bytes; null and empty texts are in no group;
repeated rows are copies of each other; a null id sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm import blocks as B
from tieout.llm import hashing
from tieout.llm.components import merged
from tieout.llm.tables import free_memory, free_name, release_shuffles, settled, stored, stored_by

SHINGLE_WORDS = 5
BANDS, ROWS = 20, 4
SET_BITS = 40
CHUNK = 1024
FEW = 100  # texts that are compared with each other rather than with a centre; doubles each round
#: Registers in which linked texts agree at least: by chance, one pair in 10 million at the threshold has fewer.
SLACK = 0.25
IN_WORD = np.array([c >= 128 or chr(c).isalnum() or c == 95 for c in range(256)])


def prob_minhash(keys: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, registers: int) -> np.ndarray:
    """The winning key of each register, for ``n`` weighted sets at once; 0 where a set is empty."""
    first = np.full(n * registers, np.inf)
    winner = np.zeros(n * registers, np.uint64)
    time, turn, golden = np.zeros(len(keys)), 0, 0x9E3779B97F4A7C15
    while len(keys):
        turn += 1
        random = hashing.mix(keys + np.uint64(turn * golden % 2**64))
        time = time - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights
        at = owner * registers + (hashing.mix(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        winner[at[won]] = keys[won]
        open_, which = np.unique(owner, return_inverse=True)
        going = time < first.reshape(n, registers)[open_].max(axis=1)[which]
        keys, weights, owner, time = keys[going], weights[going], owner[going], time[going]
    return winner.reshape(n, registers)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key and text of each distinct shingle, and two hashes of each text's words."""
    data, at = B.text_bytes(pa.chunked_array([pc.utf8_lower(texts)]))
    starts, ends, first = hashing.words(data, at, IN_WORD)
    wordless = (np.diff(first) == 0) & (np.diff(at) > 0)
    values = hashing.of_bytes(data)
    words = hashing.spans(values, starts, ends)
    counts = np.diff(first)
    whole = np.where(wordless, hashing.spans(values, at[:-1], at[1:]), hashing.spans(words, first[:-1], first[1:]))
    sums = np.concatenate([[0], np.cumsum(words, dtype=np.uint64)]).astype(np.uint64)
    second = np.where(wordless, np.diff(at).astype(np.uint64), sums[first[1:]] - sums[first[:-1]])
    owner = np.repeat(np.arange(len(counts)), counts)
    keys = hashing.windows(words, SHINGLE_WORDS)
    inside = owner[: len(keys)] == owner[len(owner) - len(keys):]
    short = np.flatnonzero(((counts > 0) & (counts < SHINGLE_WORDS)) | wordless)
    keys, owner = np.concatenate([keys[inside], whole[short]]), np.concatenate([owner[: len(inside)][inside], short])
    keys = B.leading(keys, SET_BITS)
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], owner[new], np.stack([whole, second])


def _signatures(docs: DataFrame, doc_id: str, text: str, key: str | None) -> DataFrame:
    """Per row: a ``row`` number (``key``, or else a new one), ``doc``, two hashes of its words, ``bands``, a byte of each register (``marks``) and its shingle ``set``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for k in range(0, batch.num_rows, CHUNK):
                part = batch.slice(k, CHUNK)
                n = part.num_rows
                keys, owner, whole = _shingles(part.column(1))
                winner = prob_minhash(keys, np.ones(len(keys)), owner, n, BANDS * ROWS)
                bands = np.zeros((n, BANDS), np.uint64)
                for r in range(ROWS):
                    bands = hashing.mix(bands * np.uint64(31) + winner[:, r::ROWS] + np.arange(BANDS, dtype=np.uint64))
                at = np.searchsorted(owner, np.arange(n + 1))
                sets = [B.pack_array(keys[a:b]) if b > a else None for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_pydict({
                    "marks": pa.array([x.tobytes() for x in (winner >> np.uint64(56)).astype(np.uint8)], pa.binary()),
                    "row": part.column(2) if key else np.arange(row, row + n), "doc": part.column(0).cast(pa.int64()), "h1": whole[0].view(np.int64), "h2": whole[1].view(np.int64),
                    "bands": pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands.reshape(-1).view(np.int64))), "set": pa.array(sets, pa.binary())})
                row += n
        free_memory()

    columns = [F.col(f"`{doc_id}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"), *([F.col(f"`{key}`").alias("row")] if key else [])]
    return docs.select(*columns).mapInArrow(sign, "marks binary, row long, doc long, h1 long, h2 long, bands array<long>, set binary")


def _joined(pairs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """``pairs`` of rows a and b with ``column`` of both. ``texts`` is laid out by row, so only pairs move."""
    one = lambda name: texts.select(F.col("row").alias(name), F.col(column).alias(f"of_{name}"))
    return pairs.select("a", "b").join(one("b"), "b").join(one("a"), "a").select("a", "b", "of_a", "of_b")


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    last, held = None, None
    for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
        if x != last:
            last, held = x, B.unpack_array(x, np.uint64)
        yield held, B.unpack_array(y, np.uint64)


def _plausible(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``pairs`` without those whose registers rule a link out, before any set of shingles moves."""
    least = int((threshold - SLACK) * BANDS * ROWS)

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for k in (2, 3))
            yield batch.select(["a", "b"]).filter(pa.array((x == y).sum(axis=1) >= least))

    return _joined(pairs, texts, "marks").mapInArrow(agree, "a long, b long")


def _compared(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``pairs`` with the exact Jaccard ``similarity`` of their shingle sets, how many shingles they
    have in ``common`` and how many b has, its ``size``.

    ``added`` holds the first shingles of b that a lacks, in order of their hashes: as many as
    b can lack of a linked text, and one."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, own = [], []
            for x, y in _unpacked(batch):
                new = np.setdiff1d(y, x, assume_unique=True)
                found.append((len(y) - len(new), len(x), len(y)))
                own.append(new[: int((1 - threshold) * len(y) + 1e-9) + 1])
            common, first, size = np.array(found, np.int64).reshape(-1, 3).T
            at = pa.array(np.cumsum([0, *map(len, own)]), pa.int32())
            added = pa.ListArray.from_arrays(at, pa.array(np.concatenate([*own, np.zeros(0, np.uint64)]).astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(common / (first + size - common)), pa.array(common), pa.array(size), added],
                ["a", "b", "similarity", "common", "size", "added"])

    return _joined(pairs, texts, "set").mapInArrow(measure, "a long, b long, similarity double, common long, size long, added array<long>")


def _parts_of_centre(placed: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different groups that can be linked by shingles of their centre alone.

    That takes t / (1 + t) of their summed sizes, from each; ``most`` is the size of the
    largest partner for which a text has that many. Equal steps of size make it an equal join.
    """
    step = lambda size: F.floor(F.log(size) * 20)
    sized = placed.withColumn("most", F.col("common") * ((1 + threshold) / threshold) - F.col("size") + 1e-6).where(F.col("most") >= threshold * F.col("size"))
    x = sized.where("root <> centre").withColumn("step", F.explode(F.sequence(step(threshold * F.col("size")), step(F.col("most"))))).alias("x")
    y = sized.withColumn("step", step(F.col("size"))).alias("y")
    once = (F.col("y.root") == F.col("y.centre")) | (F.col("x.b") < F.col("y.b"))
    fits = (F.col("y.size") <= F.col("x.most")) & (F.col("x.size") <= F.col("y.most")) & (F.col("x.root") != F.col("y.root"))
    pairs = x.join(y, (F.col("x.a") == F.col("y.a")) & (F.col("x.step") == F.col("y.step")) & fits & once)
    return pairs.select(F.col("x.b").alias("a"), F.col("y.b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8, key: str | None = None) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``class_id`` (the smallest id of its group),
    ``class_size`` and ``kept``, true for one row of each group, with that id.

    ``key`` names a column of distinct long numbers, which the result then has too."""
    spark = docs.sparkSession
    rows = stored(_signatures(docs, doc_id, text, key), "signatures")
    copies = rows.where("set is not null").groupBy("h1", "h2").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    copies = stored(copies, "equal-texts")
    banded = rows.join(copies.select(F.col("first").alias("row")), "row").select("row", F.posexplode("bands").alias("band", "key"))
    banded = banded.select("row", F.xxhash64("band", "key").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    banded = stored(banded.join(sizes, "bucket"), "shared-bands")
    release_shuffles(spark)
    fame = stored(banded.groupBy("row").agg(F.sum("size").alias("fame")), "shared-counts")
    texts = stored_by(rows.join(fame, "row").select("row", "marks", "set").repartition("row"), "row", "candidate-texts")
    groups = fame.select(F.col("row").alias("node"), F.col("row").alias("root"))
    buckets, links, few = banded.select("bucket", "row"), None, FEW
    while True:
        # one order of the texts for all rounds: each round's centres come later in it, so rounds end
        centres = buckets.join(fame, "row").groupBy("bucket").agg(F.max(F.struct("fame", (-F.col("row")).alias("row"))).alias("top"))
        pairs = buckets.join(centres, "bucket").select((-F.col("top.row")).alias("a"), F.col("row").alias("b")).where("a <> b").distinct()
        near = stored(_compared(pairs, texts, threshold), "compared")
        found = near.where(F.col("similarity") >= threshold).select("a", "b")
        links = found if links is None else links.unionAll(found)
        groups = merged(groups, links)
        release_shuffles(spark)

        placed = near.join(groups.withColumnRenamed("node", "b"), "b")
        mixed = placed.groupBy("a").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("a")
        mixed = mixed.join(groups.select(F.col("node").alias("a"), F.col("root").alias("centre")), "a")
        placed = stored(placed.join(mixed, "a"), "mixed-groups")
        if placed.isEmpty():
            break
        shared = placed.select("a", "b", "root", F.explode("added").alias("shingle"))
        shared = stored(shared.select(F.xxhash64("a", "shingle").alias("bucket"), F.col("b").alias("row"), "root"), "added-shingles")
        several = shared.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size")).where("low < high")
        shared = stored(shared.join(several.select("bucket", "size"), "bucket"), "next-buckets")
        buckets = shared.where(F.col("size") > few).select("bucket", "row")
        x, y = (shared.where(F.col("size") <= few).alias(name) for name in "xy")
        pairs = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.row") < F.col("y.row")) & (F.col("x.root") != F.col("y.root")))
        direct = pairs.select(F.col("x.row").alias("a"), F.col("y.row").alias("b")).unionAll(_parts_of_centre(placed, threshold)).distinct()
        direct = stored(_plausible(direct, texts, threshold), "plausible-pairs")
        more = stored(_compared(direct, texts, threshold).drop("added"), "compared-directly")
        links = more.where(F.col("similarity") >= threshold).select("a", "b")
        few *= 2

    final = rows.select("row", "doc", "h1", "h2", F.col("set").isNotNull().alias("has")).join(copies, ["h1", "h2"], "left")
    final = final.withColumn("first", F.when(F.col("has"), F.col("first")).otherwise(F.col("row")))
    final = final.join(groups.withColumnRenamed("node", "first"), "first", "left").withColumn("root", F.coalesce("root", "first"))
    final = stored(final.select("row", "doc", "root"), "near-groups")
    heads = final.groupBy("root").agg(F.min(F.struct("doc", "row")).alias("head"), F.count("*").alias("class_size"))
    return final.join(heads, "root").select(
        F.col("doc").alias(doc_id), F.col("head.doc").alias("class_id"), "class_size", (F.col("row") == F.col("head.row")).alias("kept"), *([F.col("row").alias(key)] if key else []))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row, that of the smallest id, for each group of near-duplicates."""
    key = free_name(docs, "row")
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-texts")
    # the sets of shingles go before whole texts are shuffled
    kept = settled(lambda: near_duplicates(rows, doc_id, text, threshold, key).where("kept").select(key), "kept-texts")
    release_shuffles(docs.sparkSession)
    return rows.join(kept, key).select(*(F.col(f"`{c}`") for c in docs.columns))
