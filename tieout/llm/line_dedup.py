"""Drop lines that an earlier document already has, by a perfect hash of the repeated lines.

A line is known by its key: outer white space off, A to Z in lower case. Texts are packed
into blocks, and each block lists its distinct keys once as 128-bit hashes. The lists are
cut into shards by hash. A shard finds the keys that several texts hold and builds a
minimal perfect hash over them: it gives each of n keys its own place from 0 to n - 1, so
plain arrays of n entries hold a fingerprint (which tells strangers apart), the number of
texts, and the smallest document id. Blocks then probe these arrays; lines are never
joined. A line that every text has is one entry per block, so no shard grows with the
number of copies.

Defined cases: a null or empty text is one empty line; keys of fewer than ``min_length``
code points always stay; repeated lines stay in the document with the smallest id, however
often it has them; rows with the same id never count against each other; a null id comes
after all others; an empty table gives an empty one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tieout.llm import blocks as B
from tieout.llm import hashing
from tieout.llm.tables import free_name, release_shuffles, stored, stored_by

SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
MIN_LENGTH = 10
KEYS_PER_BYTE = 1 / 64
NO_ID = np.iinfo(np.int64).max
KEEP, DROP, DROP_IN_LATER = range(3)

LISTS = "shard int, block long, keys binary, prints binary, texts binary, firsts binary"
INDEX = "shard int, sizes array<int>, bits binary, prints binary, texts binary, firsts binary"
COUNTS = T.StructType([T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])


class PerfectHash:
    """Places 0 to n - 1 for n distinct 64-bit keys, in about 3 bits each.

    Keys try a level of twice as many cells as there are keys; those alone in their cell
    stay there, the others go on to the next level. A key's place is the number of taken
    cells before its own.
    """

    def __init__(self, sizes: list[int], taken: np.ndarray):
        self.sizes, self.taken = sizes, taken
        self.before = np.concatenate([[0], np.cumsum(taken)])

    @staticmethod
    def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (hashing.mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            cells = cls._cells(keys, len(sizes), 2 * len(keys))
            taken = np.bincount(cells, minlength=2 * len(keys)) == 1
            sizes.append(len(taken))
            levels.append(taken)
            keys = keys[~taken[cells]]
        return cls(sizes, np.concatenate([*levels, np.zeros(0, bool)]))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; strangers get any place, or -1."""
        out, open_, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            cells = start + self._cells(keys[open_], level, size)
            here = self.taken[cells]
            out[open_[here]] = self.before[cells[here]]
            open_, start = open_[~here], start + size
        return out


def _keys(text: bytes, least: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The lines of a text, which of them are long enough, and their hashes."""
    lines = text.split(b"\n")
    keys = [line.strip(SPACE).lower() for line in lines]  # of bytes, this changes A to Z only
    long = [k for k, key in enumerate(keys) if len(key) >= least and (len(key) >= 4 * least or len(key.decode(errors="replace")) >= least)]
    found = b"".join([xxhash.xxh3_128_digest(keys[k]) for k in long])
    return lines, np.array(long, np.int64), np.frombuffer(found, np.uint64).reshape(-1, 2)


def _ids(column: pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(NO_ID).to_numpy()


def _texts(column: pa.ChunkedArray) -> Iterator[bytes]:
    for chunk in column.chunks:
        for value in chunk.cast(pa.large_binary()):
            yield value.as_py() or b""


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts hashes, and where each distinct one begins in it."""
    order = np.lexsort((hashes[:, 1], hashes[:, 0]))
    ranked = hashes[order]
    new = np.ones(len(ranked), bool)
    new[1:] = (ranked[1:] != ranked[:-1]).any(axis=1)
    return order, np.flatnonzero(new)


def _block_keys(rows: pa.Table, doc_id: str, text: str, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and document id of each long enough line of a block."""
    found = [_keys(x, least)[2] for x in _texts(rows[text])]
    owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
    return np.concatenate([*found, np.zeros((0, 2), np.uint64)]), owner, _ids(rows[doc_id])[owner]


def listed_keys(blocks: DataFrame, doc_id: str, text: str, n_shards: int, least: int) -> DataFrame:
    """Each block's distinct keys by shard, with the number of texts and the smallest id that have them."""
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes, owner, ids = _block_keys(B.unpack_table(packed.as_py()), doc_id, text, least)
                if not len(hashes):
                    continue
                order, at = _distinct(hashes)
                keys, held = hashes[order][at], owner[order]
                fresh = np.ones(len(held), bool)  # lines of a text in one group stand together, as sorting is stable
                fresh[1:] = held[1:] != held[:-1]
                fresh[at] = True
                texts, firsts = np.add.reduceat(fresh, at, dtype=np.uint32), np.minimum.reduceat(ids[order], at)
                cuts, parts = B.cut(keys[:, 0], n_shards), []
                for shard in np.flatnonzero(np.diff(cuts)):
                    one = slice(cuts[shard], cuts[shard + 1])
                    parts.append((int(shard), block, *(B.pack_array(np.ascontiguousarray(x[one])) for x in (keys[:, 0], keys[:, 1], texts, firsts))))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*parts), (pa.int32(), pa.int64(), *[pa.binary()] * 4))], ["shard", "block", "keys", "prints", "texts", "firsts"])

    return blocks.select("block", "rows").mapInArrow(lists, LISTS)


def _unpacked(rows: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [B.unpack_array(x, kind) for x in rows[name].to_pylist()]


def line_index(lists: DataFrame, min_texts: int = 2) -> DataFrame:
    """The arrays of each shard over the keys that at least ``min_texts`` texts hold."""
    def build(rows: pa.Table) -> pa.Table:
        hashes = np.stack([np.concatenate(_unpacked(rows, c, np.uint64)) for c in ("keys", "prints")], axis=1)
        order, at = _distinct(hashes)
        texts = np.add.reduceat(np.concatenate(_unpacked(rows, "texts", np.uint32))[order], at, dtype=np.int64)
        firsts = np.minimum.reduceat(np.concatenate(_unpacked(rows, "firsts", np.int64))[order], at)
        several = texts >= min_texts
        keys, prints = hashes[order][at][several].T
        # keys with equal first halves are told apart by the second
        found = PerfectHash.build(np.ascontiguousarray(keys ^ hashing.mix(prints)))
        place = np.argsort(found.places(keys ^ hashing.mix(prints)))
        arrays = [prints[place], np.minimum(texts[several][place], 2**32 - 1).astype(np.uint32), firsts[several][place]]
        packed = [zstandard.compress(np.packbits(found.taken).tobytes(), 1), *map(B.pack_array, arrays)]
        return pa.table([pa.array([rows["shard"][0].as_py()], pa.int32()), pa.array([found.sizes], pa.list_(pa.int32())), *(pa.array([x], pa.binary()) for x in packed)],
                        ["shard", "sizes", "bits", "prints", "texts", "firsts"])

    return lists.groupBy("shard").applyInArrow(build, INDEX)


def probed(lists: DataFrame, index: DataFrame) -> DataFrame:
    """For each block, what to do with each of its keys."""
    def probe(rows: pa.Table, arrays: pa.Table) -> pa.Table:
        keys, prints, firsts = _unpacked(rows, "keys", np.uint64), _unpacked(rows, "prints", np.uint64), _unpacked(rows, "firsts", np.int64)
        found = PerfectHash([], np.zeros(0, bool))
        if arrays.num_rows:
            sizes = arrays["sizes"][0].as_py()
            bits = np.frombuffer(zstandard.decompress(arrays["bits"][0].as_py()), np.uint8)
            found = PerfectHash(sizes, np.unpackbits(bits, count=sum(sizes)).astype(bool))
            known, owners = _unpacked(arrays, "prints", np.uint64)[0], _unpacked(arrays, "firsts", np.int64)[0]
        marks = []
        for key, print_, first in zip(keys, prints, firsts):
            place, mark = found.places(key ^ hashing.mix(print_)), np.full(len(key), KEEP, np.uint8)
            some = np.flatnonzero(place >= 0)
            some = some[known[place[some]] == print_[some]] if len(some) else some
            if len(some):
                mark[some] = np.where(owners[place[some]] < first[some], DROP, DROP_IN_LATER)
            marks.append(zstandard.compress(mark.tobytes(), 1))
        n = len(marks)
        return pa.table([rows["block"].cast(pa.int64()), rows["shard"].cast(pa.int32()), pa.array([0] * n, pa.int32()), pa.array(marks, pa.binary())], ["block", "bucket", "phase", "marks"])

    return lists.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(probe, B.ANSWERS)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_length: int = MIN_LENGTH, min_texts: int = 2) -> DataFrame:
    """``docs`` without the lines that a document of smaller id has, for lines of ``min_texts`` texts or more.

    A struct column ``lines`` (or its first free numbered form) counts each text's lines
    (``n_lines``) and those dropped (``n_dropped``)."""
    counts = free_name(docs, "lines")
    blocks = B.text_blocks(docs, text)
    n_shards = max(8, math.ceil(B.bucket_count(blocks, KEYS_PER_BYTE)))
    lists = stored_by(listed_keys(blocks, doc_id, text, n_shards, min_length).repartition("shard"), "shard", "line-lists")
    index = stored(line_index(lists, min_texts), "line-index")
    marks = stored(probed(lists, index), "line-marks")
    release_shuffles(docs.sparkSession)

    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        rows = B.unpack_table(block["rows"][0].as_py())
        hashes, owner, ids = _block_keys(rows, doc_id, text, min_length)
        order, at = _distinct(hashes)
        group = np.empty(len(hashes), np.int64)
        group[order] = np.repeat(np.arange(len(at)), np.diff(np.append(at, len(order))))
        first = np.minimum.reduceat(ids[order], at) if len(at) else ids
        mark = B.marks_of(answers, 0)[group] if len(at) else np.zeros(0, np.uint8)
        gone = (mark == DROP) | ((mark == DROP_IN_LATER) & (ids > first[group]))
        edges = np.searchsorted(owner, np.arange(rows.num_rows + 1))
        kept, n_lines, n_dropped = [], [], []
        for k, body in enumerate(_texts(rows[text])):
            dropped = gone[edges[k]: edges[k + 1]]
            lines = body.split(b"\n")
            n_lines.append(len(lines))
            n_dropped.append(int(dropped.sum()))
            if n_dropped[-1]:
                out = set(_keys(body, min_length)[1][dropped].tolist())
                body = b"\n".join([line for i, line in enumerate(lines) if i not in out])
            kept.append(body)
        rows = rows.set_column(rows.column_names.index(text), text, pa.array(kept, pa.binary()).cast(pa.string()))
        return rows.append_column(counts, pa.StructArray.from_arrays([pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["n_lines", "n_dropped"]))

    schema = T.StructType([*docs.schema.fields, T.StructField(counts, COUNTS)])
    return B.with_answers(blocks, marks, cut, schema)
