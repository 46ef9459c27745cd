"""Stages of the corpus pipeline on documents without ids and with repeated ones."""

from __future__ import annotations

import random

import corpus_pipeline
from rows import SCHEMA, prose


def test_documents_are_judged_by_their_own_text(spark, scratch):
    """Clean and leaked texts, made up for the test, share ids or have none."""
    rng = random.Random(9)
    item, clean = prose(rng, 40), [prose(rng, 60) for _ in range(4)]
    leaked = [prose(rng, 20) + " " + item + " " + prose(rng, 20) for _ in range(3)]
    rows = [(1, clean[0]), (1, leaked[0]), (None, clean[1]), (None, leaked[1]), (2, leaked[2]), (3, clean[2]), (3, clean[3])]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, "aa", "s", None, None) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.without_benchmarks(spark, docs, scratch)
    assert sorted(r.text for r in kept.collect()) == sorted(clean) and kept.columns == docs.columns


def test_one_document_of_each_group_stays(spark, scratch):
    rng = random.Random(3)
    texts = [prose(rng, 60) for _ in range(5)]
    near = texts[0] + " more"
    rows = [(5, texts[0]), (4, near), (4, near), (4, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3]),
            (7, texts[4]), (7, texts[4]), (8, None), (9, "")]
    docs = spark.createDataFrame([(i, t, "aa", "s", None, None) for i, t in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.one_of_each_group(spark, docs, scratch)
    assert sorted(map(repr, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(repr, [
        (4, near), (4, texts[1]), (None, texts[2]), (None, texts[3]), (7, texts[4]), (8, None), (9, "")]))
    assert kept.columns == docs.columns
