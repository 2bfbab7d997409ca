"""Duplicate detection against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from tests.llm.conftest import sentence
from valuecraft.llm import embeddings, exact, lines, simhash
from valuecraft.llm.common import components


def groups_of(ids, links) -> dict:
    """Smallest id reachable from each id, by plain search."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for i in sorted(ids):
        todo = [] if i in found else [i]
        while todo:
            x = todo.pop()
            if x not in found:
                found[x] = i
                todo += near[x]
    return found


def test_components_of_chains_stars_and_pairs(spark):
    rng = random.Random(1)
    names = rng.sample(range(1000), 120)
    links = [*zip(names[:60], names[1:60]), *((names[60], x) for x in names[61:90]), *zip(names[90::2], names[91::2]), (names[3], names[3])]
    rng.shuffle(links)
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups_of(names, links)


def test_no_links_no_components(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_duplicates(docs, rows, no_docs, tmp_path):
    index = exact.open_index(docs.sparkSession, f"file://{tmp_path}/index", buckets=4)
    assert exact.deduplicate(no_docs, index, 4).count() == 0
    want = defaultdict(list)
    for doc, text, *_ in rows:
        want[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    got = {r.doc_id: r for r in exact.deduplicate(docs, index, 4).collect()}
    assert len(got) == len(rows)
    for text, group in want.items():
        for doc in group:
            r = got[doc]
            assert (r.keep_id, r.group_size, r.kept, bytes(r.digest)) == (min(group), len(group), doc == min(group), hashlib.sha256(text.encode()).digest())


def test_index_remembers_earlier_loads(spark, tmp_path):
    path = f"file://{tmp_path}/index"
    first = spark.createDataFrame([(5, "a  b"), (7, "c")], "doc_id long, text string")
    second = spark.createDataFrame([(1, "a b"), (2, "new"), (3, "new"), (None, "lost")], "doc_id long, text string")
    exact.deduplicate(first, exact.open_index(spark, path, 4), 4)
    got = {r.doc_id: (r.keep_id, r.kept) for r in exact.deduplicate(second, exact.open_index(spark, path, 4), 4).collect()}
    assert got == {1: (5, False), 2: (2, True), 3: (2, False)}
    assert spark.read.parquet(path).count() == 3


def plain_fingerprint(text, n):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_texts(docs, rows, no_docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, 4, 4).collect()}
    prints = {doc: plain_fingerprint(text, 4) for doc, text, *_ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {d: r.fingerprint % (1 << 64) for d, r in got.items()} == prints
    assert {d: r.component_id for d, r in got.items()} == groups_of(prints, links)
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_ring_finds_every_close_pair(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for p in list(prints):
        for bits in (1, distance, distance + 1, distance + 2):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    got = {(r.a, r.b) for r in simhash.ring_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "WINDOW", 64)
    monkeypatch.setattr(embeddings, "TILE", 16)
    monkeypatch.setattr(embeddings, "MISS", 1e-7)
    rng = np.random.default_rng(3)
    vectors = [rng.standard_normal(12) for _ in range(150)]
    vectors += [vectors[0] + s * rng.standard_normal(12) for s in np.linspace(0, 0.3, 80)]  # one dense group, some far from its centre
    for _ in range(30):
        vectors.append(vectors[-1] + 0.2 * rng.standard_normal(12))  # a chain
    rows = [(i, v.tolist(), i % 2 if i < 150 else 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 12, [1.0, None] * 6, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0], [2.0, 4.0], rows[0][1]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (0, rows[0][1], 0)]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93).collect()}

    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: x for i, _, x in rows}
    links = [(a, b) for a in usable for b in usable if a != b and label[a] == label[b] and usable[a].size == usable[b].size and usable[a] @ usable[b] >= 0.93]
    want = groups_of({i for i, *_ in rows}, links)
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_links for i, r in got.items()} == {i: sum(a == i for a, _ in links) for i in want}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_links_in_a_crowded_label(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "WINDOW", 16)
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    vectors = unit(2 * unit(rng.standard_normal(64)) + unit(rng.standard_normal((3000, 64))))  # all lean one way: cosines near 0.8
    aside = rng.standard_normal((300, 64))
    aside = unit(aside - (aside * vectors[:300]).sum(1, keepdims=True) * vectors[:300])
    vectors = np.concatenate([vectors, 0.931 * vectors[:300] + (1 - 0.931**2) ** 0.5 * aside])
    units = embeddings.unit_vectors(spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label string"))
    found = {r.id: r.component for r in components(embeddings.find_links(units, 0.93)).collect()}
    assert np.mean([found.get(i, -1) == found.get(3000 + i, -2) for i in range(300)]) >= 0.98


def test_repeated_passages_of_lines(spark):
    rng = random.Random(9)
    passage = [sentence(rng, n) for n in (20, 18, 25)]
    long_line, short = sentence(rng, 60), sentence(rng, 8)
    own = lambda k: [sentence(rng, 15) for _ in range(k)]
    texts = {
        1: [*own(3), *passage, *own(2), long_line, short],
        2: [*own(1), "", *(" " + x + "\t" for x in passage), short, *own(2)],
        3: [long_line, *own(2), short],
        4: own(6),
        5: [*own(1), *passage, *own(1), *passage],
        6: [short, "", short],
    }
    rows = [(i, "\n".join(t)) for i, t in texts.items()] + [(7, None), (8, ""), (9, " \n "), (None, long_line)]
    got = {r.doc_id: r for r in lines.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    removed = {i: r.removed_lines for i, r in got.items() if r.removed_lines}
    assert removed == {1: [8], 2: [2, 3, 4], 3: [0], 5: [1, 2, 3, 5, 6, 7]}  # the row without an id comes first and keeps the long line
    for i, t in rows:
        assert got[i].text == (t if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in got[i].removed_lines))


def test_passages_go_whole_though_an_earlier_text_has_a_part(spark):
    rng = random.Random(4)
    own = lambda: sentence(rng, 15)
    rows, want = [], {}
    for k in range(0, 180, 3):
        passage = [own() for _ in range(4)]
        part = passage[:3] if k % 2 else passage[1:]
        rows += [(k, [own(), *part, own()]), (k + 1, [own(), *passage, own()]), (k + 2, [own(), own(), *passage, own()])]
        want[k + 2] = [2, 3, 4, 5]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in rows], "doc_id long, text string")
    got = {r.doc_id: r.removed_lines for r in lines.remove_repeats(docs).collect()}
    assert {i: got[i] for i in want} == want


def test_passages_go_to_their_last_line(spark):
    rng = random.Random(6)
    rows = []
    for k in range(0, 600, 2):
        passage = [sentence(rng, rng.randint(6, 24)) for _ in range(8)]
        rows += [(i, "\n".join([sentence(rng, 15), *passage, sentence(rng, 15)])) for i in (k, k + 1)]
    got = {r.doc_id: r.removed_lines for r in lines.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == (list(range(1, 9)) if i % 2 else []) for i in got)


def test_no_lines(no_docs):
    assert lines.remove_repeats(no_docs).count() == 0
