"""Approximate nearest vectors by inner product, with multiprobe p-stable hashing.

Vectors are scaled to length one at most and get one more coordinate that fills them up
to it; the nearest of these by Euclidean distance is then the largest inner product. A
table hashes them with a few Gaussian projections, each cut into steps. A query also
visits the neighbouring buckets, in order of the chance that a near vector was cut off
into them, which falls with the squared distance to the steps' edges. What all tables
find is merged and ranked by exact inner products in double precision.

Vectors are scaled and hashed in ranges of norms, so a few long ones don't press all others
into one bucket. A query that finds fewer than it asks for is compared with every vector.

The vectors of a bucket and the queries that visit it are both split into parts of about
``SHARD``, and each pair of parts is a task, so neither many copies of one vector nor many
queries burden one machine.

``PROBES`` suit vectors with hardly any structure, which need wide search; recall on such
is above 0.9. With clustered vectors, fewer probes and more projections do.

Defined cases: vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part; equal scores are ordered by id; equal vectors under
several ids all count; rows that repeat an id count once, by their best score; a query
with fewer candidates gets those there are.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.tables import stored

TABLES, PROJECTIONS, STEP, PROBES = 4, 4, 2.0, 12
SHARD = 20_000
TIE = 1e-9
RANGE = 1024**PROJECTIONS * TABLES  # bucket numbers of one range of norms
PACKED = "bucket long, n long, ids binary, vectors binary"


@lru_cache(maxsize=4)
def _family(size: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    return rng.normal(size=(size + 1, TABLES * PROJECTIONS)), rng.uniform(0, STEP, TABLES * PROJECTIONS)


def _places(vectors: np.ndarray, longest: np.ndarray | None = None) -> np.ndarray:
    """Each projection of each vector, in steps: [vector, table, projection]. Queries have no ``longest``."""
    norms = np.linalg.norm(vectors, axis=1)
    scaled = vectors / (norms if longest is None else longest)[:, None]
    filled = np.zeros(len(vectors)) if longest is None else np.sqrt(np.maximum(0, 1 - (norms / longest) ** 2))
    lines, shift = _family(vectors.shape[1])
    return ((np.column_stack([scaled, filled]) @ lines + shift) / STEP).reshape(-1, TABLES, PROJECTIONS)


def _buckets(steps: np.ndarray) -> np.ndarray:
    """A number for each table and its steps."""
    table = np.arange(TABLES).reshape(-1, *[1] * (steps.ndim - 3))
    return ((steps.astype(np.int64) + 512) @ (1024 ** np.arange(PROJECTIONS))) * TABLES + table


def probes(places: np.ndarray) -> np.ndarray:
    """The ``PROBES`` buckets of each table most likely to hold near vectors: [vector, table, probe]."""
    home = np.floor(places)
    inside = places - home
    cost = np.stack([inside**2, np.zeros_like(inside), (1 - inside) ** 2], axis=-1)
    moves = np.array(list(product((-1, 0, 1), repeat=PROJECTIONS)))
    total = sum(cost[:, :, k, :][:, :, moves[:, k] + 1] for k in range(PROJECTIONS))
    best = np.argsort(total, axis=2, kind="stable")[:, :, :PROBES]
    return _buckets(home[:, :, None, :] + moves[best])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def usable(vectors: DataFrame, vec_id: str, vector: str) -> tuple[DataFrame, int]:
    """``id`` and ``vector`` of the vectors that take part, and their length."""
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector")).where("id is not null")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = rows.where((F.size("vector") > 0) & ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return (rows.where(F.size("vector") == size["size"]), size["size"]) if size else (rows, 1)


def _longest(rows: DataFrame) -> np.ndarray:
    """The largest norm of each range of norms; a range spans a factor of two."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    tops = rows.select(norm.alias("norm")).groupBy(F.round(F.log2("norm"))).agg(F.max("norm").alias("norm")).collect()  # bounded by the exponents of a double
    return np.array(sorted(r["norm"] for r in tops) or [1.0])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` nearest found for each row of
    ``queries`` among all ``vectors`` with another id."""
    rows, size = usable(vectors, vec_id, vector)
    longest = _longest(rows)
    ranges = np.arange(len(longest)) * RANGE
    asked = usable(queries, vec_id, vector)[0].where(F.size("vector") == size)

    def packed(query: bool):
        def pack(batches):
            for batch in batches:
                ids, data = batch.column(0).to_numpy(), _matrix(batch.column(1), size)
                if not len(ids):
                    continue
                if query:
                    buckets = (probes(_places(data))[..., None] + ranges).reshape(len(ids), -1)
                else:
                    own = np.minimum(np.searchsorted(longest, np.linalg.norm(data, axis=1) * (1 - 1e-12)), len(longest) - 1)
                    buckets = _buckets(np.floor(_places(data, longest[own]))) + ranges[own, None]
                flat, owner = buckets.reshape(-1), np.repeat(np.arange(len(ids)), buckets.shape[1])
                order = np.argsort(flat, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(flat[order])) + 1):
                    own = owner[part]
                    yield pa.RecordBatch.from_pydict({"bucket": flat[part[:1]], "n": pa.array([len(own)], pa.int64()), "ids": [ids[own].tobytes()], "vectors": [data[own].tobytes()]})

        return pack

    index = stored(rows.mapInArrow(packed(False), PACKED), "vector-index")
    visits = stored(asked.mapInArrow(packed(True), PACKED), "vector-probes")
    shards = stored(index.groupBy("bucket").agg(F.ceil(F.sum("n") / SHARD).alias("shards")), "vector-shards")

    def whole(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64()), "ids": [batch.column(0).to_numpy().tobytes()], "vectors": [_matrix(batch.column(1), size).tobytes()]})

    def unpack(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return (np.frombuffer(b"".join(part["ids"].to_pylist()), np.int64), np.frombuffer(b"".join(part["vectors"].to_pylist()), np.float64).reshape(-1, size))

    def rank(here: pa.Table, wanted: pa.Table) -> pa.Table:
        (ids, data), (asking, lines) = unpack(here), unpack(wanted)
        out = []
        for a in range(0, len(asking) if len(ids) else 0, 256):
            rough = lines[a: a + 256] @ data.T
            rough[asking[a: a + 256, None] == ids] = -np.inf
            # products of a whole matrix differ in the last digits, so ties are settled on exact ones
            least = np.partition(rough, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(rough), -np.inf)
            for row, query, line, bound in zip(rough, asking[a: a + 256], lines[a: a + 256], least):
                at = np.flatnonzero((row >= bound - TIE * (1 + abs(bound))) & (row > -np.inf)) if bound > -np.inf else np.flatnonzero(row > -np.inf)
                exact = (data[at] * line).sum(axis=1)
                best = np.lexsort((ids[at], -exact))[:k]
                out.append((np.full(len(best), query), ids[at][best], exact[best]))
        q, v, s = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"query_id": q, "vec_id": v, "score": s})

    def search(visits: DataFrame) -> DataFrame:
        """Each part of a bucket's vectors meets each part of its queries in a task of its own."""
        parts = visits.groupBy("bucket").agg(F.ceil(F.sum("n") / SHARD).alias("parts")).join(shards, "bucket")
        parts = stored(parts, "vector-parts")
        split = lambda df, own, other, a, b: df.join(parts, "bucket").select(
            "bucket", "ids", "vectors", F.pmod(F.xxhash64("ids"), F.col(own)).alias(a), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(b))
        here, asking = split(index, "shards", "parts", "shard", "part"), split(visits, "parts", "shards", "part", "shard")
        key = ("bucket", "shard", "part")
        return here.select(*key, "ids", "vectors").groupBy(*key).cogroup(asking.select(*key, "ids", "vectors").groupBy(*key)).applyInArrow(rank, "query_id long, vec_id long, score double")

    found = stored(search(visits).groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), "vector-found")
    # queries with too few visit every bucket of one table, which holds each vector once
    served = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"))
    rest = stored(asked.join(served, "id", "left_anti").select("id", "vector").mapInArrow(whole, "n long, ids binary, vectors binary"), "vector-rest")
    if not rest.isEmpty():
        more = search(rest.crossJoin(shards.where(F.col("bucket") % TABLES == 0).select("bucket")))
        found = found.unionAll(more).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
