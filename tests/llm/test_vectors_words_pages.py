"""Whitening, spelling variants and page texts against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from valuecraft.llm import articles, queries, spelling, whitening

VECTORS = "vec_id long, embedding array<float>, component int, n string"


def vector_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    x = rng.standard_normal((200, 6)) @ rng.standard_normal((6, 6)) * [1, 1, 3, 1, 0.1, 1]
    rows = [(i, [float(v) for v in np.float32(r)], 1, "x") for i, r in enumerate(x)]
    rows += [(i + 500, rows[7][1], None, None) for i in range(60)]  # one vector many times
    nan, inf = float("nan"), float("inf")
    return rows + [(900, None, 1, ""), (901, [], 1, ""), (902, [1.0] * 5 + [None], 1, ""), (903, [nan] * 6, 1, ""), (904, [inf] * 6, 1, ""), (905, [1.0] * 3, 1, ""), (None, rows[0][1], 1, "")]


@pytest.mark.parametrize("origin", [0, 1_000_000])
def test_whitening_agrees_with_a_plain_decomposition(spark, origin):
    rows = vector_rows()
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(3), components=4, origin=origin).toPandas()
    good = [(i, v) for i, v, *_ in rows if v and len(v) == 6 and None not in v and np.isfinite(v).all()]
    x = np.floor(np.array([v for _, v in good], float) * 64).astype(np.int64) + origin
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(0)
    values, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - mean) @ axes[:, :4] / np.sqrt(values[:4])
    assert len(got) == 4 * len(good) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    assert got["vec_id"].isna().sum() == 4
    got = got.dropna(subset=["vec_id"]).set_index(["vec_id", "component"]).sort_index()
    for k in range(4):
        column = np.array([got.loc[(i, k + 1), "whitened"] for i, _ in good if i is not None])
        plain = want[[j for j, (i, _) in enumerate(good) if i is not None], k]
        assert np.abs(column - plain * np.sign(column @ plain)).max() < 1e-7
        assert got.loc[(0, k + 1), "explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
    total = fit.sum(0)
    for j, (i, _) in enumerate(good[:20]):
        assert got.loc[(i, 1), "deviation"] == Decimal(sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[j], total)))


def test_whitening_without_directions(spark):
    for rows in ([], [(1, None, 1, "")], [(i, [1.0, 2.0], 1, "") for i in range(5)]):
        assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).count() == 0
    line = [(i, [float(i), 2.0 * i, 5.0], 1, "") for i in range(9)]
    assert {r.component for r in whitening.whiten(spark.createDataFrame(line, VECTORS)).collect()} == {1}


def test_small_eigenvalues_are_exact():
    rng = np.random.default_rng(1)
    turn, _ = np.linalg.qr(rng.standard_normal((9, 9)))
    scales = 10.0 ** -np.arange(9)
    values, axes = whitening.principal_axes(np.diag(scales))
    assert np.allclose(values, scales, rtol=1e-14) and np.allclose(np.abs(axes), np.eye(9))
    values, axes = whitening.principal_axes(turn @ np.diag(scales) @ turn.T)
    assert np.allclose(values, scales, rtol=1e-6) and np.allclose(axes.T @ axes, np.eye(9), atol=1e-12)


def test_whitened_vectors_of_a_folder(spark, sf0001):
    got = queries.whitened_vectors(spark, sf0001)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert dict(got.dtypes)["deviation"] == "bigint" and got.count() == 16 * got.select("vec_id").distinct().count() > 0


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture()
def misspelt() -> list[str | None]:
    rng = random.Random(8)
    base = ["".join(rng.choices("abcdéß", k=rng.randint(7, 9))) for _ in range(40)] + ["a" * 300, "a" * 299 + "b", "a" * 301]
    words = []
    for i, w in enumerate(base):
        words += [w] * (2 + 3 * i)
        for _ in range(4):
            at = rng.randrange(len(w))
            words += [w[:at] + rng.choice(["", "a", "é", w[at] + "c"]) + w[at + 1 :]] * rng.randint(1, 3)
    rng.shuffle(words)
    texts = [", ".join(w.upper() if w.isascii() else w for w in words[i::50]) for i in range(50)]
    return texts + [None, "", "12 ... short words", *["repeated repeated"] * 3]


@pytest.mark.parametrize("cell_words, sample", [(8192, 1 << 18), (20, 1 << 18), (20, 60)])
def test_spelling_variants(spark, misspelt, monkeypatch, cell_words, sample):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", sample)
    docs = spark.createDataFrame([(None, t, "x", 5) for t in misspelt], "doc_id long, text string, word string, n int")
    got = {r.word: r for r in spelling.variants(docs.repartition(4)).collect()}
    counts = Counter(w.lower() for t in misspelt for w in (t or "").split(", ") for w in w.split() if len(w) >= 7 and w.isalpha())
    counts = {w: n for w, n in counts.items() if n >= 2}
    assert got.keys() == counts.keys()
    forms = {}
    for w, n in counts.items():
        close = [v for v in counts if near(w, v)]
        best = min(close, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * n:
            forms[w] = best
        assert (got[w].n, got[w].n_near, got[w].form, got[w].form_n) == (n, len(close), forms.get(w), counts.get(forms.get(w)))
    assert forms
    for w in counts:
        root = w
        while root in forms:
            root = forms[root]
        assert got[w].root == root


def test_long_chains_of_forms(spark):
    chain = spark.createDataFrame([(f"w{i:02d}", f"w{i + 1:02d}") for i in range(18)], "word string, form string")
    assert {r.root for r in spelling.follow(chain).collect()} == {"w18"}


def test_no_words(spark, no_docs):
    assert spelling.variants(no_docs).count() == 0


PARAGRAPH = "Rivers rise in spring, when the snow melts, and fall again in late summer, as every miller knows."
PAGES = {
    "": "",
    "<p>": "",
    "plain &amp; simple, without any element": "plain & simple, without any element",
    f"<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{PARAGRAPH}</article><footer>&copy; us": f"Title\n{PARAGRAPH}",
    # No element names the article: the division with the paragraphs wins, with the heading beside it.
    f"<body><div><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></div><h1>Title</h1><div class=text><p>{PARAGRAPH}<p>Short.<p>{PARAGRAPH}</div><div id='sidebar'><p>{PARAGRAPH}</div>": f"Title\n{PARAGRAPH}\nShort.\n{PARAGRAPH}",
    f"<article class='post has-comments'><header><h1>Title</h1><p>By A. Writer</p></header><script>if (a < b) '<p>x</p>'</script><p>{PARAGRAPH}</p><form><p>Your mail?</p></form></article><section class=comments><article><p>{PARAGRAPH}</p></article></section>": f"Title\n{PARAGRAPH}",
    f"<body><form action=/><div class=cookie-notice>We use cookies</div><table><tr><td><p>{PARAGRAPH}<p>a &lt; b\n\t and&nbsp;c<br>d</td><td class=menu>x</td></tr></table></form>": f"{PARAGRAPH}\na < b and c d",
    f"<nav><a href=x>Home</a><article><p>{PARAGRAPH}<ul><li>one, two</li><li>three</li></ul></article>": f"{PARAGRAPH}\none, two\nthree",
    f"<main><section><p>{PARAGRAPH}</section><section><p>{PARAGRAPH}</section><aside>{PARAGRAPH}</aside></main>": f"{PARAGRAPH}\n{PARAGRAPH}",
    f"<article><p title='a > b'>{PARAGRAPH}</p><!-- <p>hidden</p> --><p>The end</p></article><div cla": f"{PARAGRAPH}\nThe end",
}


@pytest.mark.parametrize("html", PAGES)
def test_main_text(html):
    assert articles.main_text(html) == PAGES[html]


def test_pages_of_any_shape_take_linear_time():
    for part in ("<div>", "</p>", "<a '", '<a "x', "<!-", "<li>", "<p>x", "&", "</div></span>"):
        assert isinstance(articles.main_text(part * 100_000), str)


def test_extraction_replaces_a_text_column(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, f"<p>{PARAGRAPH}", "old"), (2, f"<p>{PARAGRAPH}", None)], "page_id long, html string, text string")
    got = articles.extract(pages)
    assert got.columns == pages.columns and sorted(r.text for r in got.collect()) == ["", PARAGRAPH, PARAGRAPH]
    assert articles.extract(pages.limit(0)).count() == 0


def test_page_articles_of_a_folder(spark, sf0001):
    got = queries.page_articles(spark, sf0001)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert got.where("n_chars != char_length(text) OR text LIKE '%©%'").count() == 0 and got.where("n_chars > 0").count() > 0
