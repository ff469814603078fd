"""Groups of edited copies compared with all pairs of their shingle sets."""

from __future__ import annotations

import random

from tieout.llm import near_dedup


def _edited_copies() -> list[str]:
    """Invented texts: copies of one text with few to many changes, of a longer form of it, and parts of it."""
    rng = random.Random(11)
    new = lambda n: ["".join(rng.choices("abcdefghij", k=7)) for _ in range(n)]
    original = new(150)
    longer = original[:110] + new(60)
    out = [original, longer]
    for k in range(140):
        copy = list(longer if k % 3 == 0 else original)
        for place in rng.sample(range(len(copy)), k % 9):
            copy[place] = new(1)[0]
        out.append(copy[: len(copy) - 5 * (k % 7)] if k % 4 == 0 else copy)
    rng.shuffle(out)
    return [" ".join(words) for words in out]


def _groups(texts: list[str]) -> list[int]:
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i: i + 5]) for i in range(len(words) - 4)})
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both >= 0.8 * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def test_no_link_is_lost_in_a_large_group_of_copies(spark):
    texts = _edited_copies()
    want = _groups(texts)
    assert 5 < len(set(want)) < 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert [got[k] for k in range(len(texts))] == want


def test_a_line_repeated_many_times_hides_no_link(spark):
    """Pairs of invented texts, of which one repeats a line that the other has once or not at all."""
    rng = random.Random(12)
    new = lambda n: " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(n))
    texts = []
    for k in range(60):
        text, line = new(120), " " + new(20)
        texts += [text + line * 100, text + line * (k % 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {k: k - k % 2 for k in range(120)}
