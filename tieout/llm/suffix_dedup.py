"""Remove passages that an earlier document already has, by blockwise suffix sorting.

Sorting every suffix of a corpus at once needs many times its size.  Two facts
make it unnecessary here.  Only ties of ``length`` bytes matter, and a difference
cover tells where they can be: of the positions modulo 21 it samples five such
that any two positions have a common shift, of at most 20, to two samples.  So
two equal strings of 50 bytes hold two equal strings of 30 bytes that both start
at samples.

1. The samples are ranked first: those whose 30 bytes occur once can't be in a
   long tie.
2. The suffixes with a sample in reach that does recur are dealt to buckets, one
   bucket is sorted at a time, and ties are settled for the smallest document.

Suffixes are ordered by a 64-bit hash of their first ``length`` bytes, since only
equality counts.  Memory is bounded by a block of texts or a bucket of suffixes.

Defined cases: a null text is empty; texts shorter than ``length`` stay; of equal
texts the one with the smallest id stays; rows with the same id don't remove each
other's passages; a null id comes before all others; other columns pass through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tieout.llm import blocks as B
from tieout.llm import hashing
from tieout.llm.tables import free_name, release_shuffles

PERIOD = 21
COVER = (0, 1, 4, 14, 16)
RANKS, TIES = 1, 2
#: Expected keys per byte of text, for the number of buckets.
SAMPLED, SUFFIXES = 0.25, 0.3


class _Texts:
    """The texts of one block, and its suffixes that may be in a tie."""

    def __init__(self, block: pa.Table, doc_id: str, text: str, length: int, bits: int):
        self.rows = B.unpack_table(block["rows"][0].as_py())
        self.block, self.length, self.bits = block["block"][0].as_py(), length, bits
        self.data, self.at = B.text_bytes(self.rows[text])
        ids = self.rows[doc_id].cast(pa.int64()).fill_null(-(2**62)).to_numpy()
        self.ids = np.clip(ids, -(2**62), 2**62 - 1)
        self.values = hashing.of_bytes(self.data)
        self.doc = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(self.at))

    def samples(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sampled positions, their distinct sorted keys and which key each has."""
        size = self.length - PERIOD + 1
        hashes = hashing.windows(self.values, size)
        places = np.flatnonzero(np.resize(np.isin(np.arange(PERIOD), COVER), len(hashes)))
        places = places[self.doc[places] == self.doc[places + size - 1]]
        return places, *np.unique(B.leading(hashes[places], self.bits), return_inverse=True)

    def suffixes(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions whose first ``length`` bytes may recur, their distinct sorted keys and which key each has."""
        places, keys, which = self.samples()
        recurs = (B.marks_of(answers, RANKS) > 0) | (np.bincount(which, minlength=len(keys)) > 1)
        n = max(0, len(self.data) - self.length + 1)
        near = np.zeros(len(self.data) + PERIOD + 1, np.int32)
        near[places[recurs[which]] + 1] = 1
        np.cumsum(near, out=near)
        may = (near[PERIOD: PERIOD + n] > near[:n]) & (self.doc[:n] == self.doc[len(self.doc) - n:])
        at = np.flatnonzero(may)
        return at, *np.unique(hashing.windows(self.values, self.length)[at], return_inverse=True)

    def first_ids(self, at: np.ndarray, which: np.ndarray, n: int) -> np.ndarray:
        """The smallest id in the block that has each key."""
        first = np.full(n, 2**62, np.int64)
        np.minimum.at(first, which, self.ids[self.doc[at]])
        return first


def _tied(group: np.ndarray, notes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """1 where a document before the whole block has the key, 2 where only one with the block's first id has.

    Blocks hold consecutive ranges of ids. The note tells that only the block's
    last id has the key; any other id comes before each later block.
    """
    reach = np.full(int(group.max()) + 1, 2**63 - 1, np.int64)
    np.minimum.at(reach, group, 2 * last + notes)
    return np.where(reach[group] <= 2 * first, 1, np.where(reach[group] <= 2 * first + 1, 2, 0))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50, spans: str = "removed", whole: bool = False) -> DataFrame:
    """``docs`` with ``text``, as bytes, without what earlier documents have, and a struct ``spans`` (or its first free numbered form):
    ``n_bytes`` of the whole text, ``starts`` and ``ends`` of the removed runs, in bytes.

    A byte goes if a string of ``length`` bytes that covers it also starts in a
    document with a smaller id. Strings are judged on the texts as given. With ``whole``,
    a character goes only if all its bytes do, and ``text`` stays a string.
    """
    spark, spans = docs.sparkSession, free_name(docs, spans)
    blocks = B.text_blocks(docs, text, order=doc_id)
    release_shuffles(spark)
    bits, few, many = B.key_bits(blocks), B.bucket_count(blocks, SAMPLED), B.bucket_count(blocks, SUFFIXES)

    def list_samples(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                own = _Texts(pa.Table.from_batches([batch.slice(k, 1)]), doc_id, text, length, bits)
                yield from B.listed(own.block, own.samples()[1], few).to_batches()

    ranks = B.answered(blocks.mapInArrow(list_samples, B.LISTED), B.in_several, RANKS)
    release_shuffles(spark)

    def list_suffixes(block: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Texts(block, doc_id, text, length, bits)
        at, keys, which = own.suffixes(answers)
        only_last = (own.first_ids(at, which, len(keys)) == own.ids[-1]).astype(np.uint8) if len(keys) else None
        return B.listed(own.block, keys, many, only_last, int(own.ids[0]), int(own.ids[-1]))

    ties = B.answered(B.with_answers(blocks, ranks, list_suffixes, B.LISTED), _tied, TIES)
    release_shuffles(spark)

    def remove(block: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Texts(block, doc_id, text, length, bits)
        at, keys, which = own.suffixes(answers)
        ids, marks = own.ids[own.doc[at]], B.marks_of(answers, TIES)[which]
        gone = (marks == 1) | ((marks == 2) & (ids > own.ids[0])) | (own.first_ids(at, which, len(keys))[which] < ids)
        return B.without(own.rows, text, own.data, own.at, at[gone], at[gone] + length, spans, whole)

    fields = [T.StructField(text, T.BinaryType()) if f.name == text and not whole else f for f in docs.schema.fields]
    return B.with_answers(blocks, ranks.unionByName(ties), remove, T.StructType(fields + [T.StructField(spans, B.REMOVED)]))
