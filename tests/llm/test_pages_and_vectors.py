"""Operators on web pages and vectors, against plain readings of small and odd tables."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from ledgerline.llm import main_text, vector_links, web_archive
from ledgerline.llm.main_text import _MARK as MARK
from ledgerline.llm.page_blocks import leaf_blocks
from ledgerline.session import fresh_folder


def test_archives_round_trip(spark):
    """A payload that quotes a whole record stays one record."""
    quoted = ("x WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:9>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
              "WARC/1.0\r\nContent-Length: 99999\r\n\r\ny")
    pages = {3: "<p>é", 1: "<p>é", 2: None, 4: "", 5: quoted, 6: "a\r\n\r\nb" * 20_000, 7: "WARC/1.0\r\n"}
    path = fresh_folder(spark, "test-archives")
    table = spark.createDataFrame([(i, f"http://x.example/{i}", h, "extra") for i, h in pages.items()],
                                  "page_id long, url string, html string, payload string")
    web_archive.write_archives(table.repartition(2), path, "2024-01-01T00:00:00Z")
    got = {r["record_id"]: r for r in web_archive.read_archives(spark, path).collect()}
    assert set(got) == {f"<urn:page:{i}>" for i in pages}
    for i, html in pages.items():
        r, original = got[f"<urn:page:{i}>"], {3: 1, 4: 2}.get(i)
        assert r["http_length"] == len((html or "").encode())
        assert r["type"] == ("revisit" if original else "response")
        assert r["refers_to"] == (f"<urn:page:{original}>" if original else None)
        assert bytes(r["payload"]) == (b"" if original else (html or "").encode())


def test_chain_skips_candidates_inside_payloads():
    starts = np.array([0, 40, 55, 100, 180])
    assert web_archive.on_chain(starts, np.array([100, 55, 100, 180, 250])).tolist() == [True, False, False, True, True]


def test_links_match_brute_force(spark, monkeypatch):
    """Small chunks, so that a large group is counted by outlines as well as vector by vector."""
    monkeypatch.setattr(vector_links, "CHUNK", 16)
    rng = np.random.default_rng(3)
    centre, loose = rng.standard_normal((2, 8))
    x = np.vstack([rng.standard_normal((150, 8)), centre + 0.05 * rng.standard_normal((70, 8)),
                   loose + 0.35 * rng.standard_normal((70, 8)), [centre] * 5])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] * 8), (905, [1.0])]
    table = spark.createDataFrame(rows + [(i, v, "x") for i, v in odd], "vec_id long, embedding array<double>, id string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_links.link_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near, group = unit @ unit.T >= 0.9, np.arange(len(x))
    for _ in x:
        group = np.array([group[row].min() for row in near])
    assert got == {i: (int(near[i].sum()) - 1, int(group[i])) for i in range(len(x))} | {i: (0, i) for i, _ in odd}
    assert vector_links.link_vectors(table.limit(0)).count() == 0


def test_links_in_a_dense_topic(spark, monkeypatch):
    """Many vectors share their first signs, far more than a window holds, and few of them are linked."""
    monkeypatch.setattr(vector_links, "WINDOW", 16)
    monkeypatch.setattr(vector_links, "BLOCK", 256)
    rng = np.random.default_rng(5)
    # Unrelated vectors of the topic have a cosine of about 0.8, the pairs one of about 0.92.
    own = rng.standard_normal((1500, 64)) / 8
    own[1::2][:300] = 0.6 * own[::2][:300] + 0.8 * own[1::2][:300]
    x = np.vstack([2 * np.eye(64)[0] + own, rng.standard_normal((1500, 64))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["n_links"] for r in vector_links.link_vectors(table).collect()}
    assert near.sum() > len(x) + 400
    assert sum(got.values()) >= 0.995 * (near.sum() - len(x))
    assert all(got[i] <= near[i].sum() - 1 for i in got)


def test_main_text_of_unseen_pages(spark):
    pick, pages, want = random.Random(77), [], {}
    for i in range(150):
        page = main_text.labelled_page(pick)
        want[i] = "\n".join(b.text.replace(MARK, "") for b in leaf_blocks(page)[0] if MARK in b.text)
        pages.append((i, page.replace(MARK, ""), "x"))
    table = spark.createDataFrame([*pages, (900, None, "x"), (901, "", "x"), (902, "<a <b <!-- <script>", "x")],
                                  "page_id long, html string, text string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(table).collect()}
    assert np.mean([got[i] == text for i, text in want.items()]) >= 0.95
    assert got[900] == got[901] == ""


def test_blocks_of_untidy_markup():
    page = ("<body><p>a &amp; <b>b</b>\n c<br>d<p>e<ul><li>f<li>g</ul><script>x='</p>'</script><!-- > h -->"
            "<a title='>' href=x>i</a> 1 < 2")
    assert [b.text for b in leaf_blocks(page)[0]] == ["a & b c d", "e", "f", "g", "i 1 < 2"]


def test_blocks_keep_formulas_and_fallback_text():
    page = ("<p>so <math><mi>x</mi><mo>=</mo><mspace width='1em'/><mn>2</mn></math> holds<p>a <svg viewBox='>'/>b<math/> c"
            "<svg><text>label</text></svg><p>d <object data=x><param name=y>e</object> <canvas>f</canvas> g<p><svg-icon></svg-icon>h")
    assert [b.text for b in leaf_blocks(page)[0]] == ["so x=2 holds", "a b c", "d e f g", "h"]


# Pages written by hand for the test, unlike those that the model learns from.
TITLE, FIRST, LAST = "A harbour reopens", "The old harbour opened again on Monday after two years of work.", "Boats may enter until ten at night."
STORY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{LAST}</p>"
MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/sport'>Sport</a></li></ul></nav>"
END = "<footer><p>Write to our office at any time.</p></footer>"
PAGES = {
    "state of the page": f"<body class='has-sidebar no-banner'>{MENU}{STORY}{END}</body>",
    "state of the article": f"<body>{MENU}<article class='post comments-open'>{STORY}</article>{END}</body>",
    "form around all": f"<body><form id='aspnetForm' action='./'>{MENU}{STORY}{END}</form></body>",
    "many frames": f"<body class='single sidebar-right'><div id='page'>{MENU}<div id='primary' class='content-area'><main id='main' class='site-main'>"
                   f"<article class='post type-post hentry'><div class='entry-content'>{STORY}</div></article></main></div>{END}</div></body>",
    "more comments than text": f"<body><article>{STORY}</article><div id='comments' class='comments-area'><ol class='comment-list'>"
                               + "<li class='comment'><p>Some reader has written more words here than the article.</p></li>" * 9 + "</ol></div></body>",
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text_of_pages_unlike_the_learnt_ones(name):
    assert main_text.trained().main_blocks([PAGES[name]]) == [[TITLE, FIRST, LAST]]


@pytest.mark.parametrize("piece", ["if x <b and ", "<div>", "<div><p>a", "<li><div>", "<a \" > <b ' "])
def test_long_pages_with_unclosed_tags_take_seconds(piece):
    begin = time.monotonic()
    main_text.trained().main_blocks([piece * (1_000_000 // len(piece))])
    assert time.monotonic() - begin < 60


def test_unclosed_comments_and_scripts_hide_the_rest():
    for page in ("<p>a</p><!-- b <i>c</i> d", "<p>a</p><script>b > c", "<p>a</p> <!-- b"):
        assert [b.text for b in leaf_blocks(page)[0]] == ["a"]
