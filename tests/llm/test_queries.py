"""The ready-made corpus jobs and the pipeline over a folder of small made-up documents."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

import corpus_pipeline
from tests.llm.test_duplicates import groups_of, plain_fingerprint
from valuecraft.llm import queries


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(str(path / "documents.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def texts(rows) -> dict:
    return {doc: text or "" for doc, text, *_ in rows}


def checksum(doc: int) -> int:
    return zlib.crc32(str(doc).encode())


def test_exact_duplicates_of_a_folder(spark, folder, texts):
    plain = {doc: re.sub(r"[\x20\x09-\x0D]+", " ", text) for doc, text in texts.items()}
    groups = {t: [doc for doc in plain if plain[doc] == t] for t in plain.values()}
    got = {tuple(r) for r in queries.exact_duplicates(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()}
    assert got == {(doc, min(groups[t]), len(groups[t]), doc == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for doc, t in plain.items()}


def test_near_duplicates_of_a_folder(spark, folder, texts):
    prints = {doc: plain_fingerprint(text, 4) for doc, text in texts.items()}
    groups = groups_of(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4])
    got = {tuple(r) for r in queries.near_duplicate_texts(spark, folder).collect()}
    assert got == {(doc, f"{prints[doc]:016x}", groups[doc]) for doc in texts}


def test_balanced_shards_of_a_folder(spark, folder, texts):
    got = queries.balanced_shards(spark, folder, shards=4).collect()
    assert {(r.doc_id, r["size"], r.text_crc32) for r in got} == {(d, len(t.encode()) + 16, zlib.crc32(t.encode())) for d, t in texts.items()}
    assert {(r.law, r.grown_shard) for r in got} == {("bytes", None)}
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_held_out_parts_of_a_folder(spark, folder, texts):
    scored = queries.text_likelihood(spark, folder).collect()
    assert {(r.doc_id, r.held_out) for r in scored} == {(d, checksum(d) % 7 == 2) for d in texts}
    tokens = {d: len(re.findall(rb"[^\x20\x09-\x0D]+", t.encode())) + 1 for d, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in scored} == tokens
    assert {r.train_tokens for r in scored} == {sum(n for d, n in tokens.items() if checksum(d) % 7 != 2)}
    predicted = queries.predicted_languages(spark, folder).collect()
    assert {(r.doc_id, r.held_out) for r in predicted} == {(d, checksum(d) % 3 == 1) for d in texts}
    assert {r.lang_pred for r in predicted if not re.search(r"[^\W\d_]", texts[r.doc_id])} == {"und"}


def test_token_digests_of_a_folder(spark, folder, texts, tokenizer_dir):
    got = {r.doc_id: r for r in queries.encoded_and_decoded(spark, folder, tokenizer_dir).collect()}
    assert {d: r.decoded_sha256 for d, r in got.items()} == {d: hashlib.sha256(t.encode()).hexdigest() for d, t in texts.items()}
    pieces = queries.packed_sequences(spark, folder, tokenizer_dir).collect()
    for d, r in got.items():
        own = [p for p in pieces if p.doc_id == d]
        assert sum(p.length for p in own) == r.n_tokens + 1 == own[0].doc_tokens
    assert max(p.offset + p.length for p in pieces) <= 2048


def test_pipeline_keeps_one_of_each_text(spark, folder, rows, texts, tokenizer_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    letters = {d for d, t in texts.items() if re.search(r"[^\W\d_]", t)}
    named = corpus_pipeline.known_language(spark, docs, folder)
    assert named.columns == docs.columns and {r.doc_id for r in named.collect()} == letters
    distinct = corpus_pipeline.distinct_texts(spark, docs, folder)
    plain = {}
    for doc in sorted(texts):
        plain.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", texts[doc]), doc)
    assert distinct.columns == docs.columns and {r.doc_id for r in distinct.collect()} == set(plain.values())
    groups = {r.component_id for r in queries.near_duplicate_texts(spark, folder).collect()}
    assert {r.doc_id for r in corpus_pipeline.distinct_contents(spark, docs, folder).collect()} == groups
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert packed and packed <= letters & set(plain.values())


def test_pipeline_without_documents(spark, no_docs, tokenizer_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, "").count() == 0
