"""Stages of the corpus pipeline on rows with odd ids and labels."""

from __future__ import annotations

import corpus_pipeline as stages
from tests.llm.conftest import SENTENCES

COLUMNS = "doc_id long, text string, lang string"


def test_missing_and_repeated_ids(spark):
    a, b, c = SENTENCES
    docs = spark.createDataFrame([(None, a, "en"), (None, b, "de"), (5, c, "es"), (5, c, "es"), (5, "another text", "en"), (None, c, "es")], COLUMNS)
    want = sorted([(-1, a), (-1, b), (5, c), (5, "another text")])
    for stage in (stages.drop_copies, stages.drop_near_copies):
        assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["text"]) for r in stage(spark, docs, "").collect()) == want


def test_language_stage(spark):
    rows = [(n, f"{SENTENCES[n % 3]} {n}", ("en", "de", "es")[n % 3]) for n in range(90)]
    docs = spark.createDataFrame([*rows, (100, "#$% 12 x 34", None), (101, "12 34", None)], COLUMNS)
    assert sorted(r["doc_id"] for r in stages.drop_undetermined(spark, docs, "").collect()) == list(range(90))
    unlabelled = docs.selectExpr("doc_id", "text", "CAST(null AS string) AS lang")
    assert sorted(r["doc_id"] for r in stages.drop_undetermined(spark, unlabelled, "").collect()) == [*range(90), 100]
