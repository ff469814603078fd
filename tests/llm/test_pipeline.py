"""The corpus pipeline from end to end, on small invented documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed int, verdict string"


def test_whole_pipeline(spark, scratch_dir):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(3000)]
    make = lambda n: " ".join(rng.choices(words, k=n))
    passage = make(40)
    texts = {k: make(200) for k in range(1, 31)}
    texts[40] = texts[1].replace(" ", "  ", 1)                                  # a near copy
    texts[41], texts[42] = make(100) + " " + passage, make(100) + " " + passage  # a shared passage
    texts[43] = make(100) + " password=made4up7here " + make(100)                # a made-up credential
    texts |= {50: None, 51: "", 52: "too short"}
    rows = [(k, t, "en", None if k % 7 == 0 else f"s{k % 2}", None if t is None else len(t), 1, "x") for k, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[4]], SCHEMA)
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == SCHEMA.replace(",", "").split()[::2]
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    assert set(kept["quality rules"]) == set(texts) - {50, 51, 52}
    assert set(kept["secrets"]) == set(kept["near-duplicates"]) == set(kept["quality rules"]) - {40}
    assert passage in kept["secrets"][41]["text"] and passage not in kept["secrets"][42]["text"]
    assert "made4up7here" not in kept["secrets"][43]["text"]
    assert all(r["n_chars"] == len(r["text"]) for r in kept["secrets"].values())
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == set(kept["secrets"])
