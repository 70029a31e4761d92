"""Spelling variants and both searches, against plain Python readings of small and odd tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import metric_search, ranked_search, spelling_variants

DOCS = "doc_id long, text string, n long, key string, rank int"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: common and rare words with misspellings, odd characters, copies, a very long one."""
    rng = random.Random(8)
    words = ["".join(rng.choice("aabdeéo") for _ in range(rng.randint(3, 9))) for _ in range(150)]
    def spelled(word: str) -> str:
        at = rng.randrange(len(word))
        return rng.choice([word, word, word, word[:at] + word[at + 1:], word[:at] + "x" + word[at:], word[:at] + "o" + word[at + 1:]])
    found = [None, "", " \n", "ONE", "one-two 3_4", "É é × 漢字", "a" * 50_000]
    for size in [40] * 150 + [20_000]:
        found.append(" ".join(spelled(rng.choice(words[:rng.choice((5, 50, 150))])) for _ in range(size)))
    return dict(enumerate([*found, found[7], found[7].upper()]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "k", 2) for i, t in texts.items()], DOCS)


def _lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def test_spelling_variants_match_brute_force(docs, texts):
    counts = Counter(w for t in texts.values() for w in re.findall("[a-zÀ-ÿ]+", _lower(t)))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    expected = {}
    for word, n in words.items():
        near = [w for w in words if _one_edit(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        form = best if best and words[best] >= 5 * n else None
        expected[word] = [form, n, len(near), form and words[form]]
    def root(word: str) -> str:
        return root(expected[word][0]) if expected[word][0] else word
    got = {r["word"]: r for r in spelling_variants.spelling_variants(docs).collect()}
    assert {w: [r["form"], r["n"], r["n_near"], r["form_n"]] for w, r in got.items()} == expected
    assert {w: r["root"] for w, r in got.items()} == {w: root(w) for w in words}
    assert sum(x[0] is not None for x in expected.values()) > 50
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


def test_spelling_variants_lead_to_the_end_of_a_chain(spark):
    """Made-up counts, each five times the one before."""
    chain = ["aaaaaa", "aaaaab", "aaaabb", "aaabbb", "aabbbb"]
    docs = spark.createDataFrame([(" ".join([w] * 5 ** (i + 1)),) for i, w in enumerate(chain)], "text string")
    got = {r["word"]: (r["form"], r["root"]) for r in spelling_variants.spelling_variants(docs).collect()}
    assert got == {w: (f, chain[-1]) for w, f in zip(chain, [*chain[1:], None], strict=True)}


def _ranked(texts: dict, items: dict, most: int) -> list[tuple]:
    terms = {i: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(t)) for i, t in texts.items()}
    number, total = sum(bool(t) for t in terms.values()), sum(map(len, terms.values()))
    df = Counter(w for t in terms.values() for w in set(t))
    result = []
    for item, text in items.items():
        wanted, found = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))), []
        for doc, own in terms.items():
            tf, length = Counter(own), 10 + 90 * len(own) * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 8 * length))
                        for w in wanted if tf[w])
            found += [(-score, doc)] if score > 0 else []
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:most], 1)]
    return result


@pytest.mark.parametrize("segment", [60, 4_000_000])
def test_ranked_documents_match_brute_force(spark, docs, texts, segment, monkeypatch):
    rng = random.Random(9)
    whole = [t for t in texts.values() if t and 100 < len(t) < 1000]
    items = {i: " ".join(rng.sample(rng.choice(whole).split(), 12)) for i in range(30)} | {50: None, 51: "", 52: "zzz", 53: "é ONE 4 é"}
    table = spark.createDataFrame([(i, t, "x") for i, t in items.items()] + [(None, "one", "x")], "item_id long, text string, score string")
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(ranked_search, "SEGMENT_POSTINGS", segment)
    got = ranked_search.ranked_documents(docs, table, most=7)
    assert sorted(map(tuple, got.collect())) == sorted(_ranked(texts, items, 7))
    assert ranked_search.ranked_documents(docs.limit(0), table).count() == 0
    assert ranked_search.ranked_documents(docs, table.limit(0)).count() == 0


def test_accumulators_stop_without_losing_a_document():
    """Each query's result from postings, whatever score is assured beforehand."""
    import numpy as np
    rng = np.random.default_rng(3)
    for _ in range(30):
        table = rng.integers(1, 60, (12, 200)) * (rng.random((12, 200)) < rng.random((12, 1)) ** 2)
        terms, docs = np.nonzero(table)
        starts = np.searchsorted(terms, np.arange(13))
        order = np.argsort((table > 0).sum(axis=1), kind="stable")
        total = table.sum(axis=0)
        best = np.sort(total)[::-1]
        for least in (1, int(best[9]), int(best[0]) + 1):
            found, reached = ranked_search.best_of_segment(order, starts, docs, table[terms, docs], table.max(axis=1), 200, 10, least)
            assert (total[found] == reached).all()
            assert set(np.flatnonzero(total >= max(least, best[9], 1))) <= set(found.tolist())


@pytest.fixture(scope="module")
def vectors():
    """Topics of different density and length, copies, and odd ones."""
    rng = random.Random(2)
    topics = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [[x + rng.gauss(0, 0.05 * (i % 5)) for x in topics[min(7, int(rng.expovariate(0.7)))]] for i in range(1500)]
    rows += [rows[0]] * 300 + [None, [], [0.0] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6,
                               [1.0, 2.0], [2.0, 1.0], [1e30] * 6, [40.0] * 6]
    return dict(enumerate(rows))


@pytest.mark.parametrize(("page", "values"), [(256, 2**19), (8, 600)])
def test_best_products_match_brute_force(spark, vectors, page, values, monkeypatch):
    for name, value in (("PAGE", page), ("SUBTREE_VALUES", values), ("GROUP_VALUES", values)):
        monkeypatch.setattr(metric_search, name, value)
    rows = [(i, v, 1) for i, v in vectors.items()]
    table = spark.createDataFrame(rows + rows[:50], "vec_id long, embedding array<double>, part int").withColumn(
        "vector", metric_search.whole_numbers(F.col("embedding"), 64)).withColumn("asks", F.col("vec_id") % 20 == 0)
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()
             if v and all(x is not None and math.isfinite(x) and abs(x) < 1e20 for x in v)}
    expected = []
    for i in whole:
        if i % 20 == 0:
            scores = [(-sum(a * b for a, b in zip(whole[i], v, strict=True)), k) for k, v in whole.items() if k != i and len(v) == len(whole[i])]
            expected += [(i, rank, k, -s) for rank, (s, k) in enumerate(sorted(scores)[:20], 1)]
    assert sorted(map(tuple, metric_search.best_products(table).collect())) == sorted(expected)
    assert metric_search.best_products(table.limit(0)).count() == 0


def test_pages_cover_their_members():
    import numpy as np
    rows = np.vstack([np.random.default_rng(1).normal(size=(1000, 4)), np.zeros((700, 4))])
    pages = metric_search.halves(rows)
    assert sorted(np.concatenate(pages).tolist()) == list(range(1700)) and max(map(len, pages)) <= metric_search.PAGE
