"""Language identification, text scoring and sharding on small made-up corpora."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from tests.llm.conftest import sentence
from valuecraft.llm import language, ppm, sharding


def test_languages_of_held_out_texts(spark, no_docs):
    rng = random.Random(2)
    letters = {"aa": "abcdeilnr", "bb": "abcdeouzk", "cc": "àéiortnsm"}
    made = [(i, sentence(rng, rng.randint(8, 60), letters[lang]), lang) for i, lang in enumerate(rng.choices(list(letters), k=300))]
    model = language.fit(spark.createDataFrame(made[:200] + [(900, None, "aa"), (901, "zz", None)], "doc_id long, text string, lang string"))
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 !? \n", "aa"), (1003, made[0][1] * 3000, None)]
    got = {r.doc_id: r for r in language.predict(spark.createDataFrame(made[200:] + odd, "doc_id long, text string, lang string"), model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in made[200:]]) > 0.97
    assert [(got[i].lang_pred, got[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert got[1003].lang_pred == made[0][2]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.fit(no_docs)
    assert language.predict(no_docs, nothing).count() == 0
    assert nothing.predict(["abc"])[0] == ["und"]


def test_long_texts_give_the_same_buckets(monkeypatch):
    whole = [b for b, _ in language.gram_buckets(["abc def " * 20])][0]
    monkeypatch.setattr(language, "CHARS_AT_ONCE", 40)
    parts = list(language.gram_buckets(["x", "abc def " * 20, "y"]))
    assert len(parts) == 3
    same = sum((Counter(parts[1][0][0].tolist()) & Counter(whole[0].tolist())).values())
    assert same >= whole.shape[1] - 1


def test_scores_of_texts(docs, rows, no_docs):
    training = docs.where("doc_id % 4 != 0")
    got = {r.doc_id: r for r in ppm.score(docs, training).collect()}
    words = {doc: [*(text or "").encode().lower().split(), b""] for doc, text, *_ in rows}
    counts = Counter(w for doc, ws in words.items() if doc % 4 for w in ws)
    total = sum(counts.values())
    assert len(got) == len(rows)
    for doc, ws in words.items():
        r = got[doc]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), rel_tol=1e-9)
        assert r.score < 0
    assert ppm.score(no_docs, no_docs).count() == 0
    alone = ppm.score(docs.where("text = ''"), no_docs).first()
    assert math.isclose(alone.score, -math.log10(256), rel_tol=1e-6)


def test_rare_strings_count_like_frequent_ones(docs, monkeypatch):
    training = docs.where("doc_id % 4 != 0")
    counts = ppm.count_strings(training).toPandas()
    model = ppm.ByteModel(counts["code"].to_numpy(np.uint64), counts["n"].to_numpy())
    want = {r.doc_id: model.logs(*ppm.strings([b" ".join(ppm.words_of(r.text))])[:2]).sum() for r in docs.collect()}
    for most in (0, 3000, 1 << 21):
        monkeypatch.setattr(ppm, "MAX_NODES", most)
        got = {r.doc_id: r.score for r in ppm.score(docs, training).collect()}
        assert all(math.isclose(got[i], want[i], rel_tol=1e-5) for i in want)


def test_probabilities_add_up_to_one(docs):
    counts = ppm.count_strings(docs).toPandas()
    model = ppm.ByteModel(counts["code"].to_numpy(np.uint64), counts["n"].to_numpy())
    for context in (b"", b"a", b"abc de", b"zzz"):
        # The chance of each next byte: what a text with it has beyond the rest, which is the same context again.
        codes, predicted, _ = ppm.strings([context + bytes([b]) for b in range(256)])
        chances = []
        for b in range(256):
            text = context + bytes([b]) if b != ppm.END else context
            chances.append(10 ** _last(model, text, b == ppm.END))
        assert math.isclose(sum(chances), 1, rel_tol=1e-4)


def _last(model: ppm.ByteModel, text: bytes, at_end: bool) -> float:
    """log10 probability of the last byte of a text, or of its end."""
    logs = model.logs(*ppm.strings([text])[:2])
    return logs[len(text) - (not at_end)]


def test_shards_are_contiguous_and_even(spark):
    rng = random.Random(4)
    sizes = [(i, rng.choice([16, 20, 300, 4000])) for i in range(2000)]
    total, shards = sum(s for _, s in sizes), 7
    got = sharding.shard_by_size(spark.createDataFrame(sizes, "id long, size long").repartition(6), shards, ["id"], "size").collect()
    by = [sorted((r.slot, r.id, r.size) for r in got if r.shard == k) for k in range(shards)]
    assert [i for shard in by for _, i, _ in shard] == list(range(2000))
    assert all([slot for slot, *_ in shard] == list(range(len(shard))) for shard in by)
    assert all(abs(sum(s for *_, s in shard) - total / shards) <= 4000 for shard in by)
    assert sharding.shard_by_size(spark.createDataFrame([], "id long, size long"), 3, ["id"], "size").count() == 0
