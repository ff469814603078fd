"""Scans, measures and token ids against plain versions, on random texts; and what reports leave behind."""

from __future__ import annotations

import os
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tieout.llm import license_scan, packing, passage_dedup, pii_scan, queries, quality_rules, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)


def _mixed(seed: int, parts: list[str], n: int = 1500) -> list[str | None]:
    """Random texts of the given parts, which near misses and unusual neighbours come from."""
    rng = random.Random(seed)
    return [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(n))]


def _luhn(digits: str) -> bool:
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def test_secrets(spark):
    # credentials below are made up for the test
    parts = ["password", "PassWd", "token", "api_key", "APIKEY", "\"", "'", " ", "  ", "=", ":", "abc12", "xyz", "é", "\n", "AKIA", "ABCDEFGH", "0123456789", "abcdef", "deadbeef0", "ſecret", "😀"]
    plain = {
        "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[1]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    texts = _mixed(1, parts)
    names, total = [k[0] for k in secret_scan.KINDS], 0
    for row in secret_scan.find_secrets(_table(spark, texts)).collect():
        got = {(names[s["kind"]], s["start"], s["end"]) for s in row["secrets"] if s["kind"] < secret_scan.BASE}
        text = texts[row["doc_id"]] or ""
        want = {(kind, *m.span()) for kind, (pattern, holds) in plain.items() for m in re.finditer(pattern, text, re.A) if holds(m)}
        assert got == want, text
        total += len(want)
    assert total > 100


def test_personal_data(spark):
    # addresses and numbers below are made up for the test
    parts = ["ann", "@", ".", "example", "-", " ", "1", "22", "192", "300", "4111", "1111", "+", "(", ")", "é", "\n", "+49 30 1234", "4111 1111 1111 1111", "10.0.0.1", "😀"]
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(_digits(t)) <= 19 and _luhn(_digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(_digits(t)) <= 15)}
    texts, total = _mixed(2, parts), 0
    for row in pii_scan.find_personal_data(_table(spark, texts)).collect():
        got = {(pii_scan.KINDS[s["kind"]], s["start"], s["end"]) for s in row["found"] if s["kind"] < pii_scan.BASE}
        text = texts[row["doc_id"]] or ""
        want = {(kind, *m.span()) for kind, (pattern, holds) in plain.items() for m in re.finditer(pattern, text) if holds(m[0])}
        assert got == want, text
        total += len(want)
    assert total > 100


def test_quality_measures(spark):
    texts = _mixed(3, ["a", "b", "é", " ", " ", "\n", "\n", "a b a", "#", "<>", "\t", " ", "😀"])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for row in quality_rules.judge(_table(spark, texts), labels).collect():
        text, v = texts[row["doc_id"]] or "", row["verdict"]
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k: k + 3]) for k in range(len(words) - 2)]
        again = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert (v["n_words"], v["word_chars"], v["n_symbols"], v["n_dup_lines"], v["n_repeat_words"]) == want, text
        assert v["base_failed"] == (len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_packed_ids(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = _mixed(4, [*string.ascii_letters, "the ", " house", "é", "\n", "  ", "12", "...", "😀", "ß", "é", "\t"], 400) + ["word " * 9000]
    library, ids = Tokenizer.from_file(vocabulary), {}
    for p in packing.pack(_table(spark, texts).withColumn("source", F.lit("web")), vocabulary).orderBy("doc_id", "start").collect():
        ids.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], np.uint32).tolist())
    assert ids == {k: [*library.encode(t or "", add_special_tokens=False).ids, 2] for k, t in enumerate(texts)}


def _plain_licenses(text: str) -> list[tuple[int, int]]:
    """First word and length of every match, best first unless it overlaps a better one."""
    split = lambda t: re.findall(r"[^\W_]+", t.lower())
    shingles = lambda w: {tuple(w[k: k + 3]) for k in range(len(w) - 2)}
    words, met = split(text), set()
    for _, notice in license_scan.NOTICES:
        wanted, n = shingles(split(notice)), len(split(notice))
        for first in range(len(words) - n + 1):
            share = len(wanted & shingles(words[first: first + n])) / len(wanted)
            if share >= license_scan.CONTAINED - 1e-9:
                met.add((-share, -n, first))
    taken: list[tuple[int, int]] = []
    for _, n, first in sorted(met):
        if all(first >= a + m or a >= first - n for a, m in taken):
            taken.append((first, -n))
    return sorted(taken)


def test_licenses_in_edited_notices(spark):
    rng, texts = random.Random(6), [None, "", "license"]
    for _ in range(60):
        words = rng.choices(["the", "under", "license", "software", "river", "of"], k=rng.randint(0, 90))
        for _ in range(3):
            notice = rng.choice(license_scan.NOTICES)[1].split()
            if len(notice) > 6 and rng.random() < 0.6:
                notice[rng.choice([0, -1, len(notice) // 2])] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = notice
        texts.append(" ".join(words))
    got: dict = {k: [] for k in range(len(texts))}
    for r in license_scan.find_licenses(_table(spark, texts)).collect():
        got[r["doc_id"]].append((r["first_word"], r["n_words"]))
    assert {k: sorted(v) for k, v in got.items()} == {k: _plain_licenses(t or "") for k, t in enumerate(texts)}


def test_passage_digests_depend_on_words_alone():
    import pyarrow as pa
    from tieout.llm.blocks import pack_table

    texts = pa.table({"text": ["a b c d", "x\ta \n b  c d", "a bc d e"]})
    own = passage_dedup._Words(pa.table({"rows": [pack_table(texts)], "block": [0]}), "text", 3)
    one, same, other = own.digests(np.array([0, 5, 9]), np.array([2, 2, 2]))
    assert one == same != other


@pytest.mark.parametrize("report", [queries.repeated_passages, queries.licenses, queries.repeated_lines])
def test_reports_leave_only_their_result(spark, scratch_dir, report):
    _table(spark, ["Released under the MIT License", "some words\n" * 40, None]).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    shared = spark.conf.get("spark.checkpoint.dir")
    listed = lambda: {x for x in os.listdir(shared) if x != "checkpoints"} if os.path.isdir(shared) else set()
    before, tables = listed(), spark.catalog.listTables()
    assert report(spark, scratch_dir).count() > 0
    assert len(listed() - before) == 1 and spark.catalog.listTables() == tables
