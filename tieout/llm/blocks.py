"""Find what texts share without shuffling a row for every position.

Texts are packed into blocks of a few megabytes.  A block lists the distinct
64-bit keys of its windows, sorted and cut into buckets by their value; a bucket
gathers one small array from each block, sorts them together and answers with
one mark per key.  The answers go back to the blocks by block number.  So a
passage that a third of all texts repeat is one key per block, whatever the
number of copies, and no bucket holds more than its share of the distinct keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tieout.llm.tables import free_memory, stored, stored_by

BLOCK_BYTES = 2 << 20
BUCKET_KEYS = 2 << 20


def pack_table(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack_table(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def pack_array(values: np.ndarray) -> bytes:
    """Sorted or small numbers in few bytes: bytes of the same place value stand together."""
    size = values.dtype.itemsize
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, size).T).tobytes(), 1)


def unpack_array(data: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    flat = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(size, -1).T).view(dtype).reshape(-1)


def text_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end and where each begins; nulls are empty."""
    texts = column.cast(pa.large_string()).fill_null("").combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if offsets else np.zeros(1, np.int64)
    body = np.frombuffer(data, np.uint8, at[-1] - at[0], at[0]) if data and at[-1] > at[0] else np.zeros(0, np.uint8)
    return body, at - at[0]


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices of ``flat`` one after another, and where each begins, with the end of the last."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return flat[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends


def text_blocks(docs: DataFrame, text: str, order: str | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Blocks of whole rows: ``block``, ``size`` in bytes and the packed ``rows``, stored.

    With ``order``, an integer column, blocks hold consecutive ranges of it.
    A text longer than ``block_bytes`` has a block of its own.
    """
    if order:
        docs = docs.repartitionByRange(F.col(f"`{order}`")).sortWithinPartitions(F.col(f"`{order}`"))
    position = docs.columns.index(text)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": pa.array([number], pa.int64()), "size": pa.array([size], pa.int64()), "rows": [pack_table(pa.Table.from_batches(held))]})

        for batch in batches:
            at = text_bytes(pa.chunked_array([batch.column(position)]))[1]
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(at, at[first] + block_bytes - size, "right")) - 1)
                held.append(batch.slice(first, last - first))
                size += int(at[last] - at[first])
                first = last
                if size >= block_bytes or first < batch.num_rows:
                    yield block()
                    number, held, size = number + 1, [], 0
        if held:
            yield block()

    return stored_by(docs.mapInArrow(pack, "block long, size long, rows binary"), "block", "text-blocks")


def bucket_count(blocks: DataFrame, share: float) -> int:
    """Buckets for ``share`` keys per byte of text."""
    size = blocks.agg(F.sum("size")).first()[0] or 0
    return max(8, math.ceil(size * share / BUCKET_KEYS))


def cut(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted 64-bit keys."""
    edges = [k * 2**64 // n_buckets for k in range(1, n_buckets)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(edges, np.uint64)), [len(keys)]])


LISTED = "bucket int, block long, first long, last long, keys binary, notes binary"
ANSWERS = "block long, bucket int, phase int, marks binary"


def listed(block: int, keys: np.ndarray, n_buckets: int, notes: np.ndarray | None = None, first: int = 0, last: int = 0) -> pa.Table:
    """One row per bucket with the block's distinct sorted keys there, and a small note on each.

    ``first`` and ``last`` are the smallest and largest id in the block."""
    at, rows = cut(keys, n_buckets), []
    for b in np.flatnonzero(np.diff(at)):
        part = keys[at[b]: at[b + 1]]
        note = b"" if notes is None else pack_array(notes[at[b]: at[b + 1]])
        rows.append((int(b), pack_array(part), note))
    n = len(rows)
    return pa.table({
        "bucket": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([block] * n, pa.int64()),
        "first": pa.array([first] * n, pa.int64()), "last": pa.array([last] * n, pa.int64()), "keys": pa.array([r[1] for r in rows], pa.binary()), "notes": pa.array([r[2] for r in rows], pa.binary())})


Judge = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def answered(lists: DataFrame, judge: Judge, phase: int, note_type: type = np.uint8) -> DataFrame:
    """Each bucket's marks for the keys that blocks listed, stored.

    ``judge(group, notes, first, last)`` gets, for every listed key, the number of
    its group of equal keys, its note and its block's smallest and largest id, and
    returns one small number per key.
    """
    def merge(rows: pa.Table) -> pa.Table:
        keys = [unpack_array(x, np.uint64) for x in rows["keys"].to_pylist()]
        sizes = np.array([len(k) for k in keys])
        notes = [unpack_array(x, note_type) if x else np.zeros(n, note_type) for x, n in zip(rows["notes"].to_pylist(), sizes)]
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        ranked = every[order]
        group = np.empty(len(every), np.int64)
        group[order] = np.cumsum(np.concatenate([[False], ranked[1:] != ranked[:-1]]))
        marks = judge(group, np.concatenate(notes), *(np.repeat(rows[c].to_numpy(), sizes) for c in ("first", "last"))).astype(np.uint8)
        ends = np.cumsum(sizes)
        return pa.table({
            "block": rows["block"].cast(pa.int64()), "bucket": rows["bucket"].cast(pa.int32()),
            "phase": pa.array([phase] * len(sizes), pa.int32()),
            "marks": pa.array([zstandard.compress(marks[e - n: e].tobytes(), 1) for e, n in zip(ends, sizes)], pa.binary())})

    return stored(lists.groupBy("bucket").applyInArrow(merge, ANSWERS), "bucket-answers")


def in_several(group: np.ndarray, notes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Marks keys that more than one block lists."""
    return np.bincount(group)[group] > 1


def marks_of(answers: pa.Table, phase: int) -> np.ndarray:
    """A block's marks of one phase, in the order of its sorted keys."""
    rows = [r for r in answers.to_pylist() if r["phase"] == phase]
    parts = [zstandard.decompress(r["marks"]) for r in sorted(rows, key=lambda r: r["bucket"])]
    return np.frombuffer(b"".join(parts), np.uint8)


def key_bits(blocks: DataFrame) -> int:
    """Leading bits of a hash that keep chance matches of distinct keys near one in 4,000 at this size."""
    size = blocks.agg(F.sum("size")).first()[0] or 0
    return min(64, max(24, int(size).bit_length() + 10))


def leading(hashes: np.ndarray, bits: int) -> np.ndarray:
    """``hashes`` with all but their first ``bits`` bits cleared."""
    return hashes & np.uint64(2**64 - 2 ** (64 - bits))


def with_answers(blocks: DataFrame, answers: DataFrame, each: Callable[[pa.Table, pa.Table], pa.Table], schema) -> DataFrame:
    """``each(block, its answers)`` for every block."""
    def one(block: pa.Table, own: pa.Table) -> pa.Table:
        out = each(block, own)
        free_memory()
        return out

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(one, schema)


REMOVED = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("starts", T.ArrayType(T.LongType())), T.StructField("ends", T.ArrayType(T.LongType()))])


def without(rows: pa.Table, text: str, data: np.ndarray, at: np.ndarray, starts: np.ndarray, ends: np.ndarray, spans: str, whole: bool = False) -> pa.Table:
    """``rows`` with the given byte ranges cut out of ``text``, and the removed runs of each text.

    Ranges may overlap but not cross texts. With ``whole``, only whole characters go and
    ``text`` stays a string; otherwise it becomes bytes.
    """
    depth = np.zeros(len(data) + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.subtract.at(depth, ends, 1)
    gone = np.cumsum(depth[:-1]) > 0
    if whole and len(data):
        letters = np.flatnonzero((data & 0xC0) != 0x80)
        gone = np.repeat(np.logical_and.reduceat(gone, letters), np.diff(np.append(letters, len(data))))
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    padded = np.concatenate([[False], gone, [False]])
    first = np.flatnonzero(padded[1:] & (~padded[:-1] | edge))
    first = first[first < len(data)]
    first = first[gone[first]]
    last = np.flatnonzero(padded[:-1] & (~padded[1:] | edge))
    kept = np.concatenate([[0], np.cumsum(~gone)])[at]
    run = np.searchsorted(first, at).astype(np.int32)
    shift = np.repeat(at[:-1], np.diff(run))
    array = lambda x: pa.ListArray.from_arrays(pa.array(run), pa.array((x - shift).astype(np.int64)))
    body = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~gone])])
    removed = pa.StructArray.from_arrays([pa.array(np.diff(at).astype(np.int64)), array(first), array(last)], ["n_bytes", "starts", "ends"])
    return rows.set_column(rows.column_names.index(text), text, body.cast(pa.binary()).cast(pa.string() if whole else pa.binary())).append_column(spans, removed)
