"""Encoding, packing and training order against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import base64
import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from valuecraft.llm import bytebpe, ordering, packing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranked(tokenizer_dir):
    return bytebpe.ByteBpe.from_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(tokenizer_dir):
    import tiktoken

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=40), st.text("'sdtmrevl aB1\n\t .,é中　", max_size=60)), max_size=6))
def test_ids_are_those_of_the_rank_library(ranked, reference, texts):
    assert [x.tolist() for x in ranked.encode(texts)] == [reference.encode_ordinary(t) for t in texts]


def test_every_token_encodes_to_itself_or_its_parts(ranked, reference):
    tokens = [t for t in (reference.decode_single_token_bytes(i).decode(errors="ignore") for i in range(50_256)) if t]
    assert [x.tolist() for x in ranked.encode(tokens)] == [reference.encode_ordinary(t) for t in tokens]


def test_long_texts_are_cut_without_a_trace(ranked, reference, monkeypatch):
    from valuecraft.llm import pieces

    monkeypatch.setattr(pieces, "CHARS_AT_ONCE", 64)
    monkeypatch.setattr(pieces.cut_long, "__defaults__", (64,))
    texts = ["it's a  long\n\ntext, we'll cut " * 30, "x" * 50 + " \n " * 40 + "yy 12", "plain"]
    assert [x.tolist() for x in ranked.encode(texts)] == [reference.encode_ordinary(t) for t in texts]


def test_a_piece_of_any_length_stays_whole(ranked):
    from valuecraft.llm import pieces

    texts = ["one two", "7" * (pieces.CHARS_AT_ONCE + 5), "one two"]  # made up: a number without a break
    ids = list(ranked.encode(texts))
    assert [ranked.decode(x).decode() for x in ids] == texts
    assert ids[0].tolist() == ids[2].tolist()


def test_words_that_share_a_hash_are_told_apart(ranked, reference):
    # Thue-Morse words and their opposites have equal polynomial hashes modulo a power of two.
    words = ["".join("ab"[(i.bit_count() + flip) % 2] for i in range(size)) for size in (512, 1024, 2048) for flip in (0, 1)]
    texts = [" ".join(words), *words, words[3] + " again", *reversed(words)]
    for _ in range(2):
        assert [x.tolist() for x in ranked.encode(texts)] == [reference.encode_ordinary(t) for t in texts]


def test_round_trip_and_offsets(docs, rows, ranked):
    got = {r.doc_id: r for r in bytebpe.decode(bytebpe.encode(docs, ranked, with_offsets=True), ranked).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        text, r = text or "", got[doc]
        assert bytes(r.decoded).decode() == text
        assert len(r.starts) == len(r.ids) // 4
        assert all(a < b for a, b in zip(r.starts, r.ends)) and (not text or (r.starts[0], r.ends[-1]) == (0, len(text)))
    split = np.array([i for i in ranked.encode(["\U0001f9ee"])][0])
    assert split.size > 1 and b"".join(ranked.decode(split[i : i + 1]) for i in range(split.size)).decode() == "\U0001f9ee"


def test_hilbert_curve_visits_neighbours():
    bits, axes = 3, 3
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
    index = packing.hilbert_index(grid, bits)
    assert sorted(index) == list(range(len(grid)))
    steps = np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(1)
    assert (steps == 1).all()


def _whole(pieces, length):
    """Ids by document and by sequence, each gapless."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert ids.size == p.length > 0
        by_doc[p.doc_id].append((p.start, ids))
        by_sequence[p.sequence_id].append((p.offset, ids))
    for group in (by_doc, by_sequence):
        for parts in group.values():
            parts.sort(key=lambda x: x[0])
            assert [a for a, _ in parts] == np.cumsum([0] + [x.size for _, x in parts])[:-1].tolist()
    sizes = [sum(x.size for _, x in by_sequence[k]) for k in sorted(by_sequence)]
    assert all(s == length for s in sizes[:-1]) and sizes[-1] <= length
    return {k: np.concatenate([x for _, x in v]).tolist() for k, v in by_doc.items()}


def test_packing_keeps_every_id_once(docs, rows, tokenizer_dir, reference):
    vocabulary = bytebpe.ByteBpe.from_json(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    got = _whole(packing.pack(docs, vocabulary, length=256).collect(), 256)
    assert got == {doc: [*reference.encode_ordinary(text or ""), 1] for doc, text, *_ in rows}


def test_packing_nothing(no_docs, ranked):
    assert packing.pack(no_docs, ranked).count() == 0
    assert bytebpe.encode(no_docs, ranked).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_one_to_one(size):
    slots = ordering.permuted(np.arange(size), size, seed=3)
    assert sorted(slots) == list(range(size))
    assert (slots == ordering.permuted(np.arange(size), size, seed=3)).all()
    assert size < 100 or (slots != ordering.permuted(np.arange(size), size, seed=4)).any()


def test_shards_hold_the_ids_in_slot_order(spark, docs, rows, ranked, reference, tmp_path):
    length, per_shard = 64, 16
    stored = str(tmp_path / "docs")
    docs.write.parquet(stored)
    folder = tmp_path / "shards"
    placed = ordering.write_in_training_order(spark.read.parquet(stored), ranked, f"file://{folder}", length, per_shard).collect()
    shards = range(max(p.shard for p in placed) + 1)
    files = [f for i in shards for f in folder.glob(f"shard={i}/part-*")]
    assert len(files) == len(shards) > 3
    records = np.concatenate([np.fromfile(f, "<u2") for f in files]).reshape(-1, length + 1)
    assert not records[:, length].any()
    assert len(records) == max(p.slot for p in placed) + 1
    assert all(f.stat().st_size == per_shard * (length + 1) * 2 for f in files[:-1])
    got = defaultdict(list)
    for p in sorted(placed, key=lambda p: (p.doc_id, p.start)):
        assert p.shard == p.slot // per_shard and p.start == len(got[p.doc_id])
        got[p.doc_id] += records[p.slot, p.offset : p.offset + p.length].tolist()
    assert got == {doc: [*reference.encode_ordinary(text or ""), 1] for doc, text, *_ in rows}


def test_no_documents_no_shards(no_docs, ranked, tmp_path):
    assert ordering.write_in_training_order(no_docs, ranked, str(tmp_path / "none")).count() == 0
