"""Line dedup, the dataset manifest and target resampling against plain versions, on small invented rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tieout.llm import line_dedup, merkle, resampling

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Invented documents: null, empty and long texts, shared lines in other spellings, repeated rows."""
    rng = random.Random(3)
    lines = ["Shared line number %d" % k for k in range(12)] + ["short", "Ünïcode wörd", "éééééééééé", "ééééééééé"]
    spelled = lambda x: rng.choice(["", " ", "\t\r"]) + rng.choice([x, x.upper(), x.lower()]) + rng.choice(["", "\x0b "])
    out = [(10, None, "en", "a"), (11, "", None, "a"), (12, "\n\n", "en", None), (13, "x " * 30_000 + "\n" + lines[0], "en", "b")]
    for k in range(20, 90):
        own = [f"only in {k}: " + " ".join(rng.choices(["Alpha", "beta", "7", "gamma", "ß", "Ä"], k=rng.randint(0, 30))) for _ in range(3)]
        text = [spelled(x) for x in rng.choices(lines, k=rng.randint(0, 6))] + own
        rng.shuffle(text)
        out.append((k, "\n".join(text), rng.choice(["en", "en", "en", "de", None, "zz"]), rng.choice("ab")))
    return out + [out[-1], out[-1]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    schema = "doc_id long, text string, lang string, source string, lines int, tree string, key string"
    return spark.createDataFrame([(*r, 1, "t", "k") for r in rows], schema).repartition(4)


def test_perfect_hash_has_no_gaps():
    for n in (0, 1, 2, 5000):
        keys = np.random.default_rng(n).integers(0, 2**64, n, dtype=np.uint64)
        assert sorted(line_dedup.PerfectHash.build(keys).places(keys).tolist()) == list(range(n))


def test_repeated_lines(docs, rows):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    first = {}
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(doc, first.get(key(line), doc))
    want = Counter()
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == doc]
        want[doc, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "lines_1"]
    assert Counter((r["doc_id"], *r["lines_1"], r["text"]) for r in out.collect()) == want
    assert sum(n for (_, _, n, _), _ in want.items()) > 50


@pytest.mark.parametrize("depth", [1, 4])
def test_manifest(docs, rows, depth):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: sha(*map(field, (r[0], r[3], r[2], r[1])))

    def tree(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([sha(*levels[-1][k: k + 8]) for k in range(0, len(levels[-1]), 8)])
        return levels

    def others(levels, k):
        out = []
        for level in levels[:-1]:
            out += [x for i, x in enumerate(level) if i // 8 == k // 8 and i != k]
            k //= 8
        return out

    parts = defaultdict(list)
    for r in rows:
        parts[r[2]].append((r[0], leaf(r)))
    names = sorted(parts, key=lambda x: (x is not None, x or ""))
    trees = [tree([x for _, x in sorted(parts[name])]) for name in names]
    top, want = tree([t[-1][0] for t in trees]), Counter()
    for j, name in enumerate(names):
        for k, (doc, digest) in enumerate(sorted(parts[name])):
            want[doc, digest, trees[j][-1][0], top[-1][0], sha(*others(trees[j], k), *others(top, j))] += 1

    changed = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    copy = docs.withColumn("text", changed).where("doc_id <> 50")
    got = merkle.verified(docs, copy, fields=("doc_id", "source", "lang", "text"), depth=depth).collect()
    assert Counter(tuple(r[:5]) for r in got) == want
    texts = {r[0]: r[1] or "" for r in rows}
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in got)
    assert {r["doc_id"] for r in got if not r["verified"]} == {d for d, t in texts.items() if d == 50 or (d % 3 == 0 and t != t.upper())}


def test_resampling(spark, docs, rows):
    target = spark.createDataFrame([("alpha beta gamma 7",), (None,), ("ä ß",)], "text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def grams(text):
        words = word.findall((text or "").translate(LOWER))
        return len(words), [zlib.crc32(" ".join(words[i: i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    corpus, wanted = Counter(), Counter()
    for r in rows:
        corpus.update(grams(r[1])[1])
    for text in ("alpha beta gamma 7", "ä ß"):
        wanted.update(grams(text)[1])
    s, t = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t)))
    scores = []
    for doc, text, *_ in rows:
        n, found = grams(text)
        h = int(sha(f"42:{doc}")[:8], 16)
        weight = sum(map(gain, found))
        scores.append((doc, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((-x[4], x[0]) for x in scores if x[1] >= 20)
    for percent in (30, 100, 0):
        got = resampling.resample(docs, target, percent=percent).collect()
        assert Counter((r["doc_id"], r["n_features"], r["weight"], r["score"]) for r in got) == Counter((x[0], *x[2:]) for x in scores)
        drawn = sorted((r["rank"], -r["score"], r["doc_id"]) for r in got if r["rank"])
        assert drawn == [(k, *x) for k, x in enumerate(able[: len(able) * percent // 100], 1)]


def test_empty_tables(spark, docs):
    nothing = docs.limit(0)
    assert line_dedup.drop_repeated_lines(nothing).count() == 0
    assert merkle.verified(nothing, nothing, fields=("doc_id", "text")).count() == 0
    assert resampling.resample(nothing, nothing).count() == 0
    assert resampling.resample(docs, nothing).where("rank is not null").count() > 0
