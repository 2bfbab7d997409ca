"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("lang", [None, "und", "xx"])
def test_texts_with_letters_stay_whatever_the_labels(spark, lang):
    texts = ["some words", "中文", None, "", "12 !?", "more words"]
    docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1, 5}
