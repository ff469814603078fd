"""Remove long passages that occur more than once, from a compacted de Bruijn graph.

Every run of ``length`` words is an edge of the graph; it leads from its first
``length - 1`` words to its last.

1. Edges that occur once are dropped; the rest are the repeated ones.
2. A repeated edge continues if each of its occurrences is followed by the same
   repeated edge, and if that one always follows it. Chains of such edges have no
   branch and become one path each, so a page that is copied a thousand times is
   a few paths with a thousand places instead of as many edges as it has words.
3. By the coordinates of its source, each place of a path gives a digest of the words
   that stand there. Joins bring the places of equal paths together; only where
   another place has the same words are they removed.

Edges are found by 64-bit hashes, which a large corpus makes collide now and then; the
digests keep such chance matches from removing text. Words are runs of characters other than
space and the five ASCII control characters from tab to carriage return; they are
compared unchanged.

Defined cases: a null text has no words; shorter texts stay; every copy of a
repeated passage goes, the first included, also within one text; kept words are
joined by single spaces; repeated rows are copies of each other; other columns
pass through.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tieout.llm import blocks as B
from tieout.llm import hashing
from tieout.llm.tables import free_name, release_shuffles, stored

IN_WORD = np.array([c != 32 and not 9 <= c <= 13 for c in range(256)])
REPEATED, CHAINED = 1, 2
#: Expected keys per byte of text, for the number of buckets.
EDGES = 0.2
NOTHING, MANY = 0, 1

PATHS = "path long, digest long, block long, first_word long, n_edges long"
COUNTS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])


class _Words:
    """The words of one block's texts and the edges they make."""

    def __init__(self, block: pa.Table, text: str, length: int):
        self.rows, self.block = B.unpack_table(block["rows"][0].as_py()), block["block"][0].as_py()
        self.data, at = B.text_bytes(self.rows[text])
        self.starts, self.ends, self.at = hashing.words(self.data, at, IN_WORD)
        self.length = length

    def edges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words of all edges, the distinct sorted keys and which key each edge has."""
        words = hashing.spans(hashing.of_bytes(self.data), self.starts, self.ends)
        hashes = hashing.windows(words, self.length)
        doc = np.repeat(np.arange(len(self.at) - 1, dtype=np.int32), np.diff(self.at))
        first = np.flatnonzero(doc[: len(hashes)] == doc[len(doc) - len(hashes):])
        return first, *np.unique(hashes[first], return_inverse=True)

    def repeated(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for repeated edges alone."""
        first, keys, which = self.edges()
        many = (B.marks_of(answers, REPEATED) > 0) | (np.bincount(which, minlength=len(keys)) > 1)
        kept = many[which]
        return first[kept], keys[many], (np.cumsum(many) - 1)[which[kept]]

    def neighbours(self, first: np.ndarray, which: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each repeated edge, 32 bits of the edge before and after it: NOTHING if that isn't repeated."""
        short = (keys[which] >> np.uint64(32)).astype(np.uint32) | np.uint32(2)
        # an edge of the next text can't follow: texts are further apart than one word
        joined = np.diff(first) == 1
        before, after = np.zeros(len(first), np.uint32), np.zeros(len(first), np.uint32)
        after[:-1][joined], before[1:][joined] = short[1:][joined], short[:-1][joined]
        return before, after

    def digests(self, first: np.ndarray, n_edges: np.ndarray) -> np.ndarray:
        """A number for the words of each path, whatever stands between them."""
        data, out = self.data.tobytes(), np.zeros(len(first), np.int64)
        begins, ends = self.starts[first], self.ends[first + n_edges + self.length - 2]
        for k, (a, b) in enumerate(zip(begins.tolist(), ends.tolist())):
            out[k] = int.from_bytes(blake2b(b" ".join(data[a:b].split()), digest_size=8).digest(), "little", signed=True)
        return out


def _one_or_many(group: np.ndarray, n: int, value: np.ndarray) -> np.ndarray:
    """The value that all members of a group share, or MANY."""
    least, most = np.full(n, 2**32 - 1, np.uint32), np.zeros(n, np.uint32)
    np.minimum.at(least, group, value)
    np.maximum.at(most, group, value)
    return np.where(least == most, least, np.uint32(MANY))


def _chained(group: np.ndarray, notes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Bit 1: the same repeated edge comes before every occurrence; bit 2: after."""
    n = int(group.max()) + 1
    before = _one_or_many(group, n, (notes >> np.uint64(32)).astype(np.uint32)) > MANY
    after = _one_or_many(group, n, (notes & np.uint64(2**32 - 1)).astype(np.uint32)) > MANY
    return (before + 2 * after)[group]


def remove_passages(docs: DataFrame, text: str = "text", length: int = 35, counts: str = "words") -> DataFrame:
    """``docs`` with ``text`` without the words of passages of ``length`` words or more that
    occur anywhere else, and a struct ``counts`` (or its first free
    numbered form) with ``n_words`` and ``n_removed``."""
    spark, counts = docs.sparkSession, free_name(docs, counts)
    blocks = B.text_blocks(docs, text)
    n_buckets = B.bucket_count(blocks, EDGES)

    def list_edges(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                own = _Words(pa.Table.from_batches([batch.slice(k, 1)]), text, length)
                yield from B.listed(own.block, own.edges()[1], n_buckets).to_batches()

    repeated = B.answered(blocks.mapInArrow(list_edges, B.LISTED), B.in_several, REPEATED)
    release_shuffles(spark)

    def list_neighbours(block: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Words(block, text, length)
        first, keys, which = own.repeated(answers)
        before, after = (_one_or_many(which, len(keys), x).astype(np.uint64) for x in own.neighbours(first, which, keys))
        return B.listed(own.block, keys, n_buckets, (before << np.uint64(32)) | after)

    chained = B.answered(B.with_answers(blocks, repeated, list_neighbours, B.LISTED), _chained, CHAINED, np.uint64)
    release_shuffles(spark)

    def compact(block: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Words(block, text, length)
        first, keys, which = own.repeated(answers)
        marks = B.marks_of(answers, CHAINED)[which]
        begins = np.ones(len(first), bool)
        begins[1:] = (np.diff(first) != 1) | ((marks[1:] & 1) == 0) | ((marks[:-1] & 2) == 0)
        at = np.flatnonzero(begins)
        n_edges = np.diff(np.append(at, len(first)))
        return pa.table({
            "path": keys[which[at]].view(np.int64), "digest": own.digests(first[at], n_edges), "block": np.full(len(at), own.block, np.int64),
            "first_word": first[at].astype(np.int64), "n_edges": n_edges.astype(np.int64)})

    paths = stored(B.with_answers(blocks, repeated.unionByName(chained), compact, PATHS), "passage-paths")
    release_shuffles(spark)
    # Paths whose words stand nowhere else are few. Stored, their size is known, and Spark sends them
    # to the others instead of gathering all places of a path in one task.
    chance = paths.groupBy("path", "digest").agg(F.count("*").alias("n_places")).where("n_places = 1")
    found = paths.join(stored(chance.select("path", "digest"), "passage-chance"), ["path", "digest"], "left_anti").select("block", "first_word", "n_edges")

    def remove(block: pa.Table, spans: pa.Table) -> pa.Table:
        own = _Words(block, text, length)
        depth = np.zeros(len(own.starts) + 1, np.int32)
        first, n = spans["first_word"].to_numpy(), spans["n_edges"].to_numpy()
        np.add.at(depth, first, 1)
        np.subtract.at(depth, first + n + length - 1, 1)
        kept = np.cumsum(depth[:-1]) == 0
        total = np.diff(own.at)
        left = np.diff(np.concatenate([[0], np.cumsum(kept)])[own.at])
        body = _joined(own.data, own.starts[kept], own.ends[kept], left)
        numbers = pa.StructArray.from_arrays([pa.array(total.astype(np.int64)), pa.array((total - left).astype(np.int64))], ["n_words", "n_removed"])
        return own.rows.set_column(own.rows.column_names.index(text), text, body).append_column(counts, numbers)

    return B.with_answers(blocks, found, remove, T.StructType([*docs.schema.fields, T.StructField(counts, COUNTS)]))


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, per_text: np.ndarray) -> pa.Array:
    """The given words, joined by spaces, as ``per_text`` of them to each text."""
    sizes = ends - starts + 1
    after = np.cumsum(sizes)
    source = np.repeat(starts - (after - sizes), sizes) + np.arange(after[-1] if len(after) else 0)
    out = np.append(data, np.uint8(32))[source]
    out[after - 1] = 32
    last = np.cumsum(per_text)[per_text > 0] - 1
    kept = np.ones(len(out), bool)
    kept[after[last] - 1] = False
    at = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], after])[np.concatenate([[0], np.cumsum(per_text)])]]
    return pa.LargeStringArray.from_buffers(len(per_text), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(out[kept])).cast(pa.string())
