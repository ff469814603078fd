"""Pack tokenized texts into full training sequences that all have the corpus's mix of sources.

Each source is a queue of tokens. The corpus is cut into slices of ``SLICE`` sequences
that take the same share of every queue, so slices can be packed at the same time and
a source with a third of all texts is spread over all of them. Within a slice, deficit
round-robin fills one sequence after another: a source earns its share of each, takes
whole tokens, and carries what it is owed to the next. Between slices the carry is the
rounding of the queues' cut points, so it never adds up.

What is left at the end of a slice goes into sequences of a power of two tokens, which
need no padding.

Defined cases: a null or empty text is only its end token; a null source is a source of
its own; repeated rows are packed as often as they occur; a null id passes through.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.tables import free_memory, release_shuffles, stored
from tieout.llm.word_bpe import encoder

LENGTH, SLICE = 4096, 256
CHUNK_BYTES = 2 << 20


def tokenized(docs: DataFrame, vocabulary: str, doc_id: str, text: str, source: str, end_id: int) -> DataFrame:
    """Per text: ``doc``, ``queue``, its ``ids`` with ``end_id`` after them and their number ``n``, and
    where they begin among the tokens that its ``chunk`` of rows has for the queue."""
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # as large as the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, chunk = encoder(shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1 if len(ends) else []
            for a, b in pairwise([0, *cuts, batch.num_rows]):
                part = batch.slice(a, b - a)
                if not len(part):
                    continue
                ids, at = bpe.encode(pa.chunked_array([part.column(1)]))
                ids = np.insert(ids, at[1:], end_id).astype(np.uint32)
                at = at + np.arange(len(at))
                sizes, queue = np.diff(at), part.column(2).dictionary_encode("encode").indices.to_numpy()
                order = np.argsort(queue, kind="stable")
                before, start = np.cumsum(sizes[order]) - sizes[order], np.empty(len(sizes), np.int64)
                head = np.searchsorted(queue[order], queue[order])
                start[order] = before - before[head]
                small = ids.astype(np.uint16) if ids.max() < 2**16 else ids
                body = [small[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc": part.column(0), "queue": part.column(2), "chunk": pa.array([chunk] * len(sizes), pa.int64()), "start": start, "n": sizes.astype(np.int64), "ids": pa.array(body, pa.binary())})
                chunk += 1

    rows = docs.select(F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`"), F.col(f"`{source}`").cast("string"))
    return stored(rows.mapInArrow(encode, "doc long, queue string, chunk long, start long, n long, ids binary"), "tokens")


def _cut(slices, total, n: int):
    """Where slices begin in a queue of ``total`` tokens: total * slice / n, rounded down, in 64 bits."""
    return slices * (total // n) + slices * (total % n) // n


def shares(tokens: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Deficit round-robin: the length of each sequence and how many tokens each queue gives to it."""
    left, owed = tokens.copy(), np.zeros(len(tokens))
    while (rest := int(left.sum())) > 0:
        size = length if rest >= length else 1 << (rest.bit_length() - 1)
        owed += size * tokens / tokens.sum()
        taken = np.minimum(np.maximum(np.floor(owed), 0).astype(np.int64), left)
        extra = size - int(taken.sum())
        for k in np.argsort(taken - owed, kind="stable") if extra > 0 else np.argsort(owed - taken, kind="stable"):
            if not extra:
                break
            more = min(1, int(left[k] - taken[k])) if extra > 0 else -min(int(taken[k]), -extra)
            taken[k] += more
            extra -= more
        for k in np.argsort(taken - left, kind="stable"):  # queues that have run dry leave more than one token each to the others
            more = min(extra, int(left[k] - taken[k]))
            taken[k] += more
            extra -= more
        left -= taken
        owed -= taken
        yield size, taken


def pack(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", source: str = "source", end_id: int = 2, length: int = LENGTH) -> DataFrame:
    """One row for each piece of a text: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and the ``ids`` as little-endian unsigned 32-bit numbers with their ``ids_crc32``."""
    tokens = tokenized(docs, vocabulary, doc_id, text, source, end_id)
    chunks = stored(tokens.groupBy("queue", "chunk").agg(F.sum("n").alias("n")), "token-counts")
    n_slices = max(1, -(-(chunks.agg(F.sum("n")).first()[0] or 0) // (SLICE * length)))
    before = Window.partitionBy("queue").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = chunks.groupBy(F.col("queue").alias("q")).agg(F.sum("n").alias("total"))
    chunks = chunks.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))).join(totals, F.col("queue").eqNullSafe(F.col("q")))
    # Spark knows the size of a stored table, so it broadcasts a small one instead of shuffling all tokens.
    chunks = stored(chunks.select(F.col("queue").alias("q"), F.col("chunk").alias("c"), "base", "total"), "token-places")
    placed = tokens.join(chunks, F.col("queue").eqNullSafe(F.col("q")) & (F.col("chunk") == F.col("c")))
    placed = placed.select("doc", "queue", (F.col("base") + F.col("start")).alias("at"), "total", "n", "ids")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, total, n = (batch.column(k).to_numpy() for k in (2, 3, 4))
            first, last = (np.minimum((x.astype(np.float64) * n_slices / total).astype(np.int64), n_slices - 1) for x in (at, at + n - 1))
            rows = []
            for k, (a, b, whole) in enumerate(zip(first - 1, last + 1, batch.column(5).to_pylist())):
                width = len(whole) // int(n[k])
                for s in range(max(0, a), min(b, n_slices - 1) + 1):
                    lo, hi = max(int(at[k]), _cut(s, int(total[k]), n_slices)), min(int(at[k] + n[k]), _cut(s + 1, int(total[k]), n_slices))
                    if lo < hi:
                        rows.append((k, s, lo, lo - int(at[k]), whole[(lo - int(at[k])) * width: (hi - int(at[k])) * width], hi - lo))
            k, s, place, start, ids, size = zip(*rows) if rows else [()] * 6
            k = pa.array(k, pa.int64())
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array(s, pa.int64()), "doc": batch.column(0).take(k), "queue": batch.column(1).take(k), "place": pa.array(place, pa.int64()),
                "start": pa.array(start, pa.int64()), "length": pa.array(size, pa.int64()), "doc_tokens": batch.column(4).take(k), "ids": pa.array(ids, pa.binary())})
        free_memory()

    def fill(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("queue", "ascending"), ("place", "ascending")])
        queue = rows["queue"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        size, start = rows["length"].to_numpy(), rows["start"].to_numpy()
        ids = [np.frombuffer(x, np.uint16 if len(x) == 2 * n else np.uint32).astype(np.uint32) for x, n in zip(rows["ids"].to_pylist(), size)]
        per_queue = np.bincount(queue, size).astype(np.int64)
        piece, used = np.searchsorted(queue, np.arange(len(per_queue))), np.zeros(len(rows), np.int64)
        number, out = rows["slice"][0].as_py() * (SLICE + 64), []
        for _, taken in shares(per_queue, length):
            offset = 0
            for q in np.flatnonzero(taken):
                need = int(taken[q])
                while need:
                    k = piece[q]
                    some = min(need, int(size[k] - used[k]))
                    data = ids[k][used[k]: used[k] + some].tobytes()
                    out.append((k, int(start[k] + used[k]), some, zlib.crc32(data), number, offset, data))
                    used[k] += some
                    offset, need = offset + some, need - some
                    piece[q] += used[k] == size[k]
            number += 1
        k, start, some, crc, sequence, offset, data = zip(*out)
        k = pa.array(k, pa.int64())
        long = lambda x: pa.array(x, pa.int64())
        return pa.table({
            doc_id: rows["doc"].take(k), "start": long(start), "length": long(some), "ids_crc32": long(crc), "doc_tokens": rows["doc_tokens"].take(k),
            "sequence_id": long(sequence), "offset": long(offset), "ids": pa.array(data, pa.binary())})

    release_shuffles(docs.sparkSession)
    dealt = placed.mapInArrow(deal, "slice long, doc long, queue string, place long, start long, length long, doc_tokens long, ids binary")
    return dealt.groupBy("slice").applyInArrow(fill, f"`{doc_id}` long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")
