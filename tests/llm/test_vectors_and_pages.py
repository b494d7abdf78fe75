"""Vectors, pages and toxicity on small inputs made up for the tests."""

from __future__ import annotations

import time

import numpy as np
import pytest

from salesmart.llm import html_text, toxicity, vector_dedup


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    rows = rng.standard_normal((150, 24))
    rows = np.vstack([rows, rows[:40] + rng.normal(0, 0.12, (40, 24)), rows[:10], rows[:5] * 3])
    data = [(i, row.tolist()) for i, row in enumerate(rows)]
    data += [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [])]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    label = np.arange(len(rows))
    for _ in range(20):
        label = np.array([min([label[i], *label[near[i]]]) for i in range(len(rows))])
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    for cell_rows in (40, 16_384):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_vectors(
            table, cell_rows=cell_rows).collect()}
        want = {i: (int(near[i].sum()), int(label[i]), label[i] == i) for i in range(len(rows))}
        assert got == want | {i: (0, i, True) for i in range(900, 905)}
    assert vector_dedup.near_vectors(table.limit(0)).count() == 0


def test_groups_far_apart_are_joined_apart(spark):
    # Made-up vectors in single precision: groups around a few directions, one of them dense.
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 40)) * 3
    rows = np.vstack([centres[rng.integers(0, 6, 300)] + rng.standard_normal((300, 40)),
                      centres[0] + rng.normal(0, 0.01, (100, 40))]).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)],
                                  "vec_id long, embedding array<float>")
    got = {r.vec_id: r.n_links for r in vector_dedup.near_vectors(table, cell_rows=30).collect()}
    assert got == {i: int(near[i].sum()) - 1 for i in range(len(rows))}


@pytest.mark.parametrize("part", ["<span>", "</b>", "<header>", "<hr>", "<li>", "<p><span>", "<div><td>"])
def test_hostile_pages_end_soon(part):
    # A page of about a megabyte with many open elements, then the same tag again and again.
    started = time.monotonic()
    html_text.main_text("<p>text" + "<span>" * 80_000 + part * (600_000 // len(part)))
    assert time.monotonic() - started < 20


def test_article_without_boilerplate():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
      <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
      <div id=story><h1>Head &amp; line</h1><p>First   long paragraph of the <b>story</b>, with words.
      <p>Second one<br>goes on for a while and ends here.<form>Name</form></div>
      <div class="comments"><p>First!</p></div><script>var a = "<p>no</p>"</script><footer>End</footer>"""
    assert html_text.main_text(page) == ("Head & line\nFirst long paragraph of the story, with words.\n"
                                         "Second one goes on for a while and ends here.")
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<p>a")] == ["", "", "", "a"]
    assert html_text.main_text("<div>" * 5000 + "deep") == "deep"


@pytest.mark.parametrize("wrapper", [
    '<div class="content with-sidebar">', '<div class="site-content no-sidebar">', '<div id="sidebar">', "<form>",
    "<nav>"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_wrapped_article_is_kept(wrapper, tag):
    story = "A long paragraph of the story, with many words that go on for a while."
    page = (f'<body><div class="main-menu"><a href=/>Home</a></div>{wrapper}<{tag}><p>{story}</p><p>{story}</p></{tag}>'
            '<div class="post-comments"><article>First!</article></div><div class="ad-slot">Buy</div>')
    assert html_text.main_text(page) == f"{story}\n{story}"


def test_long_comments_are_not_the_article():
    comments = "".join(f"<article><p>Comment {i} says much more than the story does.</p></article>" for i in range(30))
    page = f'<div id="story"><p>A short story.</p><div class="comments">{comments}</div></div>'
    assert html_text.main_text(page) == "A short story."
    notice = "We and our partners store cookies for many purposes. " * 20
    page = f'<article><p>A short story.</p></article><div class="cookie-notice">{notice}</div><footer>{notice}</footer>'
    assert html_text.main_text(page) == "A short story."


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a</p>"), (1, "u", None)], "page_id long, url string, html string")
    assert sorted(tuple(r) for r in html_text.extract_text(pages).collect()) == [(1, "u", ""), (1, "u", "a")]


def test_chain_finds_held_out_insults(spark):
    # Made-up sentences; the mild insults stand for the toxic vocabulary.
    rng = np.random.default_rng(2)
    words, insults = [f"word{c}{d}" for c in "abcdefgh" for d in "abcdefgh"], ["clown", "loser", "moron"]
    rows = []
    for i in range(600):
        toxic = i % 5 == 0
        text = [*rng.choice(words, 30), *(rng.choice(insults, 2) if toxic else [])]
        rows.append((i, " ".join(rng.permutation(text)), int(toxic), int(toxic and i % 2 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows[:300]], "doc_id long, toxic int, severe int")
    chain = toxicity.fit_chain(docs, labels, ["toxic", "severe"])
    got = {r.doc_id: r.toxic for r in toxicity.score_toxicity(docs, chain).collect()}
    assert sum(got[r[0]] == bool(r[2]) for r in rows[300:]) >= 294 and got[9000] is False
    empty = toxicity.fit_chain(docs, labels.limit(0), ["toxic"])
    assert {r.toxic for r in toxicity.score_toxicity(docs, empty).collect()} == {False}
