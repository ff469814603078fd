"""Byte-level BPE: encode each distinct word of a corpus once, and decode ids to bytes.

Texts are split into words by the vocabulary's pattern. A block of texts keeps, for
each position, the number of its word in the block's own list of distinct words;
only the lists are shuffled, to buckets by word. There each distinct word of the
corpus is encoded once. The ids go back to the blocks that listed the word and are
put together by position. A word that is a third of all words costs one entry per
block.

Defined cases: a null or empty text has no ids and decodes to nothing; special
tokens in a text are ordinary text; repeated rows are encoded alike; other columns
pass through.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tieout.llm import blocks as B
from tieout.llm import hashing
from tieout.llm.tables import free_name, release_shuffles, stored, stored_by

#: The split pattern of the vocabulary, with white space as Unicode defines it.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?![^\p{White_Space}])|\p{White_Space}+"
BLOCK_CHARS = 6 << 20
WORDS_PER_BUCKET = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: on each line a token in base 64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _blocks(docs: DataFrame, text: str) -> DataFrame:
    """Per block: its ``rows`` without the text, the words' numbers by position, and its distinct ``words``."""
    column = docs.columns.index(text)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, number = regex.compile(PATTERN).findall, TaskContext.get().partitionId() << 32
        rows, sizes, places, seen, size = [], [], [], {}, 0

        def block() -> pa.RecordBatch:
            words = list(seen)
            flat = np.concatenate(places)
            # frequent words get small numbers, which take little room
            order = np.argsort(-np.bincount(flat, minlength=len(words)), kind="stable")
            rank = np.empty(len(words), np.uint32)
            rank[order] = np.arange(len(words))
            table = pa.Table.from_batches(rows)
            table = table.drop_columns([text]) if table.num_columns > 1 else pa.table({"": pa.nulls(len(table))})
            return pa.RecordBatch.from_pydict({
                "block": pa.array([number], pa.int64()), "n_words": pa.array([len(words)], pa.int64()), "rows": [B.pack_table(table)],
                "sizes": [np.array(sizes, np.int64).tobytes()], "places": [B.pack_array(rank[flat])],
                "words": [B.pack_table(pa.table({"w": pa.array([words[i] for i in order], pa.string())}))]})

        for batch in batches:
            start = 0
            for k, value in enumerate(batch.column(column).to_pylist()):
                found = find(value or "")
                places.append(np.fromiter((seen.setdefault(w, len(seen)) for w in found), np.uint32, len(found)))
                sizes.append(len(found))
                size += len(value or "")
                if size >= BLOCK_CHARS:
                    rows.append(batch.slice(start, k + 1 - start))
                    yield block()
                    start, number = k + 1, number + 1
                    rows, sizes, places, seen, size = [], [], [], {}, 0
            if start < batch.num_rows:
                rows.append(batch.slice(start))
        if rows:
            yield block()

    return stored_by(docs.mapInArrow(split, "block long, n_words long, rows binary, sizes binary, places binary, words binary"), "block", "word-blocks")


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with ``ids`` (or its first free numbered form) in place of ``text``: its token ids
    as little-endian unsigned 32-bit numbers."""
    spark, ids = docs.sparkSession, free_name(docs.drop(text), ids)
    shared = spark.sparkContext.broadcast(ranks)  # as large as the vocabulary, whatever the corpus
    blocks = _blocks(docs, text)
    listed = blocks.agg({"n_words": "sum"}).first()[0] or 0
    n_buckets = max(8, -(-listed // WORDS_PER_BUCKET))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = B.unpack_table(packed)["w"].combine_chunks()
                bucket = _bucket(words, n_buckets)
                parts = [(b, np.flatnonzero(bucket == b)) for b in np.unique(bucket)]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([b for b, _ in parts], pa.int32()), "block": pa.array([number] * len(parts), pa.int64()),
                    "words": pa.array([B.pack_table(pa.table({"w": words.take(pa.array(p))})) for _, p in parts], pa.binary())})

    def encode_words(rows: pa.Table) -> pa.Table:
        whole = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=shared.value, special_tokens={}).encode_ordinary
        known: dict[str, bytes] = {}
        sizes, tokens = [], []
        for packed in rows["words"].to_pylist():
            own = []
            for w in B.unpack_table(packed)["w"].to_pylist():
                if (code := known.get(w)) is None:
                    code = known[w] = np.array(whole(w), np.uint32).tobytes()
                own.append(code)
            sizes.append(zstandard.compress(np.array([len(c) // 4 for c in own], np.uint32).tobytes(), 3))
            tokens.append(zstandard.compress(b"".join(own), 3))
        return pa.table({"block": rows["block"].cast(pa.int64()), "bucket": rows["bucket"].cast(pa.int32()), "sizes": pa.array(sizes, pa.binary()), "tokens": pa.array(tokens, pa.binary())})

    lists = blocks.select("block", "words").mapInArrow(deal, "bucket int, block long, words binary")
    codes = stored(lists.groupBy("bucket").applyInArrow(encode_words, "block long, bucket int, sizes binary, tokens binary"), "word-codes")
    release_shuffles(spark)

    names = docs.columns

    def assemble(block: pa.Table, own: pa.Table) -> pa.Table:
        words = B.unpack_table(block["words"][0].as_py())["w"].combine_chunks()
        bucket = _bucket(words, n_buckets)
        lengths, starts, flat, base = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [np.zeros(0, np.uint32)], 0
        for r in own.to_pylist():
            at, size = np.flatnonzero(bucket == r["bucket"]), np.frombuffer(zstandard.decompress(r["sizes"]), np.uint32).astype(np.int64)
            lengths[at], starts[at] = size, base + np.cumsum(size) - size
            flat.append(np.frombuffer(zstandard.decompress(r["tokens"]), np.uint32))
            base += len(flat[-1])
        places = B.unpack_array(block["places"][0].as_py(), np.uint32)
        tokens, ends = B.gather(np.concatenate(flat), starts[places], lengths[places])
        at = ends[np.concatenate([[0], np.cumsum(np.frombuffer(block["sizes"][0].as_py(), np.int64))])] * 4
        body = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(tokens)]).cast(pa.binary())
        rows = B.unpack_table(block["rows"][0].as_py())
        return pa.table([body if n == text else rows[n] for n in names], [ids if n == text else n for n in names])

    fields = [T.StructField(ids, T.BinaryType()) if f.name == text else f for f in docs.schema.fields]
    return B.with_answers(blocks.drop("n_words"), codes, assemble, T.StructType(fields))


def _bucket(words: pa.Array, n_buckets: int) -> np.ndarray:
    """A bucket for each word, by its hash."""
    data, at = B.text_bytes(pa.chunked_array([words]))
    return (hashing.spans(hashing.of_bytes(data), at[:-1], at[1:]) % np.uint64(n_buckets)).astype(np.int32)


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with a column ``decoded`` (or its first free numbered form) of the bytes that ``ids`` stand for.

    The table from ids to bytes is as large as the vocabulary, so each task joins
    its rows with a copy of it. An id outside the vocabulary is an error.
    """
    size, decoded = max(ranks.values(), default=-1) + 1, free_name(docs, decoded)
    tokens = [b""] * size
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.array([len(t) for t in tokens], np.int64)
    table = docs.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths))
    column = docs.columns.index(ids)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, starts, sizes = table.value
        for batch in batches:
            step = 256
            for k in range(0, batch.num_rows, step):
                part = batch.slice(k, step)
                codes = [np.frombuffer(x or b"", np.uint32) for x in part.column(column).to_pylist()]
                every = np.concatenate(codes)
                data, ends = B.gather(flat, starts[every], sizes[every])
                at = ends[np.concatenate([[0], np.cumsum([len(c) for c in codes])])]
                body = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(codes), [None, pa.py_buffer(at), pa.py_buffer(data)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, body], [*part.schema.names, decoded])

    return docs.mapInArrow(join, T.StructType([*docs.schema.fields, T.StructField(decoded, T.BinaryType())]))
