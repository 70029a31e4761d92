"""Operators on documents, against plain Python readings of small and odd tables."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerline.llm import decontamination, line_quality, mixing, near_duplicates, personal_data, repeated_lines, token_counts

DOCS = "doc_id long, text string, source string, spans string, n_lines string, key string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and blank texts, copies, near copies, a very long text; extra columns with common names."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefg") for _ in range(rng.randint(1, 8))) for _ in range(300)]
    texts = [None, "", "  \n\t", "one", "two words", "ONE", "a common line of text\nown line number one",
             "A common line of text \nown line number two\n\na common line of text"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(120)]
        texts += [" ".join(base), " ".join(base), " ".join(base[:-2] + ["changed"])]
    texts.append(" ".join(rng.choice(words) for _ in range(60_000)))
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS), {i: t for i, t, *_ in rows}


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_match_brute_force(odd_docs, no_docs):
    docs, texts = odd_docs
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(docs, width=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


@pytest.mark.parametrize("percent", [50, 80])
def test_near_duplicates_at_the_threshold(spark, percent):
    """Pairs with exactly ``percent`` percent of their words in common, and one word less."""
    rows = []
    for i in range(200):
        common = percent - i % 2
        own = [[f"w{i}x{side}y{k}" for k in range((100 - common) // 2 + (side and common % 2))] for side in (0, 1)]
        rows += [(2 * i + side, " ".join([f"w{i}z{k}" for k in range(common)] + own[side])) for side in (0, 1)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=percent)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {i: i - i % 2 if i // 2 % 2 == 0 else i for i, _ in rows}


def test_repeated_lines_match_brute_force(odd_docs, no_docs):
    docs, texts = odd_docs
    first = {}
    for i, text in sorted(texts.items()):
        for line in (text or "").split("\n"):
            first.setdefault(line.strip(" \t\n\r\x0b\x0c").lower(), i)
    for r in repeated_lines.drop_repeated_lines(docs).collect():
        lines = (texts[r["doc_id"]] or "").split("\n")
        kept = [x for x in lines if len(k := x.strip(" \t\n\r\x0b\x0c").lower()) < 10 or first[k] == r["doc_id"]]
        assert (r["text"] or "", r["n_lines"], r["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert repeated_lines.drop_repeated_lines(no_docs).count() == 0


def test_perfect_hash_gives_each_key_its_own_place():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    keys[1, 0] = keys[0, 0]
    places = repeated_lines.look_up(repeated_lines.ranked(repeated_lines.perfect_hash(keys)), keys)
    assert sorted(places) == list(range(5000))


def test_personal_data(spark, no_docs):
    """All addresses and numbers are made up for the test."""
    text = ("\U0001f600 mail ann@mail.example.org_b@c.example, 10.0.0.255 999.1.1.1 card 4111 1111 1111 1111 "
            "call +1 (555) 010-9999. GB82 WEST 1234 5698 7654 32, ssn 123-45-6789 or 123-45-6789x")
    docs = spark.createDataFrame([(1, text), (2, None), (3, "a." * 50_000 + "@" + "b." * 50_000), (4, "1 " * 50_000)],
                                 "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], text[s["start"]:s["end"]]) for s in r["spans"]]
             for r in personal_data.find_personal_data(docs).collect()}
    assert found[1] == [("email", "ann@mail.example.org"), ("email", "_b@c.example"), ("ip", "10.0.0.255"),
                        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
                        ("iban", "GB82 WEST 1234 5698 7654 32"), ("national_id", "123-45-6789")]
    assert found[2] == [] and found[4] == []
    assert personal_data.find_personal_data(no_docs).count() == 0


@pytest.mark.parametrize("count", [1, 255, 256, 257, 40_000])
def test_places_of_many_findings(spark, count):
    """Texts with many made-up addresses of different lengths, against a plain search."""
    text = "\U0001f600 " + " ".join(f"n{i * i} 10.0.{i}.1 <u{i}@mail.example>" for i in range(count))
    row = personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string")).first()
    emails = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text)]
    ips = [("ip", *m.span()) for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text) if all(int(x) < 256 for x in m[0].split("."))]
    assert [(s["kind"], s["start"], s["end"]) for s in row["spans"]] == emails + ips


def test_mix_reaches_its_targets(odd_docs, no_docs):
    docs, texts = odd_docs
    schedule, sizes = mixing.mix(docs)
    rows = {r["doc_id"]: r for r in sizes.collect()}
    taken = {}
    for r in schedule.collect():
        taken[r["doc_id"]] = taken.get(r["doc_id"], 0) + r["words"]
    assert {i: r["size"] for i, r in rows.items()} == {i: len((t or "").split()) for i, t in texts.items()}
    assert all(n <= 2 * rows[i]["size"] for i, n in taken.items())
    for source in {r["source"] for r in rows.values()}:
        own = [i for i, r in rows.items() if r["source"] == source]
        assert abs(sum(taken.get(i, 0) for i in own) - rows[own[0]]["target"]) <= 1
    assert mixing.mix(no_docs)[0].count() == 0


def test_edited_passages_are_found(spark, odd_docs, no_docs):
    docs, _ = odd_docs
    item = " ".join(f"word{i}" for i in range(40))
    edited = item.replace("word7 ", "").replace("word20", "new word").replace("word33", "other")
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    more = spark.createDataFrame([(100, "before " + item.upper() + " after"), (101, "x y z " + edited),
                                  (102, " ".join(item.split()[:12])), (103, None)], "doc_id long, text string")
    found = {r["doc_id"]: (r["item_id"], r["start_word"], r["edits"])
             for r in decontamination.find_benchmark_passages(more.unionByName(docs.select("doc_id", "text")), items).collect()}
    assert found == {100: (1, 1, 0), 101: (1, 3, 4)}
    assert decontamination.find_benchmark_passages(no_docs, items).count() == 0
    assert decontamination.find_benchmark_passages(docs, items.where("item_id < 0")).count() == 0


def test_short_benchmark_items_match_word_for_word(spark):
    items = spark.createDataFrame([(1, "Why"), (2, "is it"), (3, "who was first"), (4, "where is it now"), (5, "it is"), (6, "")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "so where IS it now is it"), (2, "why"), (3, "who was the first"), (4, None)],
                                 "doc_id long, text string")
    found = {tuple(r) for r in decontamination.find_benchmark_passages(docs, items).collect()}
    assert found == {(1, 2, 2, 4, 0), (1, 4, 1, 5, 0), (2, 1, 0, 1, 0)}


def test_fewest_edits_match_the_plain_recurrence():
    rng = random.Random(8)
    for _ in range(200):
        item, text = ([rng.randrange(4) for _ in range(rng.randint(1, n))] for n in (8, 14))
        best = []
        for start in range(len(text) + 1):
            row = list(range(len(text) - start + 1))
            for i, x in enumerate(item, 1):
                row, last = [i], row
                for j, y in enumerate(text[start:], 1):
                    row.append(min(last[j - 1] + (x != y), last[j] + 1, row[-1] + 1))
            best.append(min(row))
        edits, start, end = decontamination.fewest_edits(np.array(item, np.uint64), np.array(text, np.uint64))
        assert edits == min(best) and start <= end


def test_quality_on_held_out_documents(spark):
    """Shouted or endlessly repeated made-up lines are bad, sentences are good."""
    rng = random.Random(2)

    def sentence():
        return " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 8))) for _ in range(12)).capitalize() + "."

    rows = []
    for i in range(400):
        bad = i % 4 == 0
        lines = [sentence() for _ in range(4)]
        if bad:
            lines[1:3] = [sentence().upper() + "!!! $$$"] * 2 if i % 8 else ["again " * 30] * 2
        rows.append((i, "\n".join(lines), int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    odd = spark.createDataFrame([(1000, None), (1001, "")], "doc_id long, text string")
    model = line_quality.train(docs, docs.where("doc_id < 300"))
    got = {r["doc_id"]: r["score"] for r in line_quality.score_documents(docs.select("doc_id", "text").unionByName(odd), model).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(q) for i, _, q in rows if i >= 300]) >= 0.97
    assert 0 <= got[1000] <= 1 and got[1000] == got[1001]
    assert line_quality.score_documents(docs.limit(0), line_quality.train(docs, docs.limit(0))).count() == 0


def test_token_counts_follow_edits(spark):
    rng, tokenizer = random.Random(6), token_counts.encoding()
    rows, want = [(0, None, None), (1, "", [(0, 0, "new text")])], {0: 0, 1: 2}
    for i in range(2, 60):
        text = "".join(rng.choice(["word", " ", "\n", "  ", "'s", "é", "12", ". ", " longer"]) for _ in range(rng.randint(1, 900)))
        edits, at, out, last = [], 0, "", 0
        for _ in range(rng.randint(1, 6)):
            at += rng.randint(0, max(1, len(text) // 4))
            if at > len(text):
                break
            end = min(len(text), at + rng.randint(0, 300))
            edits.append((at, end, rng.choice(["", " ", "x", " y z ", "\n"])))
            out, last, at = out + text[last:at] + edits[-1][2], end, end
        rows.append((i, text, edits))
        want[i] = len(tokenizer.encode_ordinary(out + text[last:]))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")
    got = token_counts.recount_tokens(token_counts.count_tokens(docs)).collect()
    assert {r["doc_id"]: r["n_tokens_edited"] for r in got} == want
    assert all(r["n_tokens"] == len(tokenizer.encode_ordinary(r["text"] or "")) for r in got)


@pytest.mark.parametrize("words", [6, 10, 15, 160, 640])
def test_benchmark_passages_with_the_most_edits(spark, words):
    """At least 95 percent of made-up items are found, whatever their length."""
    rng = random.Random(words)
    def some(count: int) -> list[str]:
        return [f"w{rng.randrange(3000)}" for _ in range(count)]
    items, docs = [some(words) for _ in range(100)], []
    for item in items:
        text = list(item)
        for at in rng.sample(range(words), words // 5):
            text[at] = rng.choice(["", "changed", f"{text[at]} inserted"])
        docs.append(" ".join(some(30) + text + some(30)))
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(enumerate(docs), "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"))
    assert found.where("doc_id = item_id").count() >= 95


def test_line_lookups_with_one_very_common_line(spark):
    """Every document has the same made-up line, in shards that no other line is in."""
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('a line that all documents have\n', sha2(string(id), 256)) AS text")
    kept = repeated_lines.drop_repeated_lines(docs).groupBy("n_dropped").count().collect()
    assert {r["n_dropped"]: r["count"] for r in kept} == {0: 1, 1: 2999}
