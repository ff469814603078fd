"""What the text jobs keep on disk or shuffle while they work."""

from __future__ import annotations

import os

from tieout.llm import near_dedup, packing
from tieout.sources.workdir import shared_root

DOCS = "doc_id long, text string, source string"


def test_shingle_sets_are_gone_before_texts_are_shuffled(spark):
    made = lambda: {f for f in os.listdir(shared_root(spark)) if f.startswith(("signatures-", "candidate-texts-"))} if os.path.isdir(shared_root(spark)) else set()
    docs = spark.createDataFrame([(1, "one two three four five six", "a"), (2, "one two three four five six", "a"), (3, "seven", "b")], DOCS)
    before = made()
    distinct = near_dedup.drop_near_duplicates(docs)
    assert made() == before
    assert sorted(r["doc_id"] for r in distinct.collect()) == [1, 3]


def test_tokens_are_shuffled_once(spark):
    docs = spark.createDataFrame([(k, f"text number {k}", f"s{k % 3}") for k in range(30)], DOCS)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100kB")
    try:
        packed = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        plan = packed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert packed.select("doc_id").distinct().count() == 30
