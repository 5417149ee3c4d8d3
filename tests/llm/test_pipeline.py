"""Stages of the corpus pipeline on made-up documents with missing and repeated ids."""

from __future__ import annotations

import corpus_pipeline


def test_near_duplicates_go_whatever_their_ids(spark):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(None, text, "a"), (None, text + " more", "a"), (1, text, "b"), (1, text, "b"),
            (1, "a text that has no copy at all in here", "b"), (2, None, None), (None, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert len(texts) == 3 and {"", "a text that has no copy at all in here"} < set(texts)
