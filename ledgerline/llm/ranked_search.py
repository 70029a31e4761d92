"""Ranked lexical search: the documents that answer each query best, term at a time.

Weights of terms come from counts over all documents. Each task then turns its
documents into postings, a segment at a time, and scores every query on them.
The rarest terms go first and open an accumulator for each document they meet.
Once the terms left could not lift a new document to the query's last place, no
more are opened; those that still can reach it are completed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Postings that a task gathers before it scores the queries on them.
SEGMENT_POSTINGS = 4_000_000
# Bytes of queries that are sent to the tasks at a time.
BLOCK_BYTES = 6_000_000
# ASCII letters in lower case and digits; other ASCII characters part terms, all beyond ASCII belong to them.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order; null has none."""
    return (text or b"").translate(_FOLD).split()


@dataclass(frozen=True)
class Queries:
    """Queries as numbers of their distinct terms, rarest first, and each term's weight."""

    known: dict[bytes, int]
    weights: np.ndarray
    terms: list[np.ndarray]
    # The length of texts enters a score as 10 plus 90 times the text's length over the mean length.
    documents: int
    words: int


@dataclass
class _Segment:
    """Postings of consecutive documents: parallel arrays, sorted by document until they are scored."""

    ids: list[int] = field(default_factory=list)
    terms: list[np.ndarray] = field(default_factory=list)
    scores: list[np.ndarray] = field(default_factory=list)
    size: int = 0


def _top(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort([ids, -scores])[:most]
    return scores[order], ids[order]


def best_of_segment(terms: np.ndarray, starts: np.ndarray, docs: np.ndarray, scores: np.ndarray, bounds: np.ndarray,
                    count: int, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents (by number) that may be among the ``most`` best of a query, and their exact scores.

    Postings of term t are those from ``starts[t]`` to ``starts[t + 1]``, by
    document; no score of it exceeds ``bounds[t]``. ``least`` is a score that a
    document must reach at least.
    """
    terms = terms[bounds[terms] > 0]
    # What the terms from each place on can add to a document.
    left = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)
    total, at = np.zeros(count, dtype=np.int64), 0
    while at < len(terms) and left[at] >= least:
        own = slice(starts[terms[at]], starts[terms[at] + 1])
        total[docs[own]] += scores[own]
        at += 1
        if count >= most and left[at] < total.max():
            least = max(least, int(np.partition(total, count - most)[count - most]))
    alive = np.flatnonzero(total)
    alive = alive[total[alive] + left[at] >= least]
    reached = total[alive]
    for term in terms[at:].tolist():
        own = docs[starts[term]:starts[term + 1]]
        place = np.minimum(np.searchsorted(own, alive), len(own) - 1)
        reached += np.where(own[place] == alive, scores[starts[term] + place], 0)
    good = reached >= least
    return alive[good], reached[good]


def _prepared(rows: list[tuple[int, bytes]], texts: DataFrame) -> Queries:
    """Looks up how many of the texts hold each term of the queries."""
    own = [list(dict.fromkeys(terms_of(text))) for _, text in rows]
    known = {term: i for i, term in enumerate(dict.fromkeys(t for each in own for t in each))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Behind the terms: the documents that hold any term, and their words.
        found = np.zeros(len(known) + 2, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found[[known[w] for w in known.keys() & set(words)]] += 1
                found[-2:] += bool(words), len(words)
        at = np.flatnonzero(found)
        yield pa.record_batch([pa.array(at), pa.array(found[at])], names=["term", "n"])

    counts = np.zeros(len(known) + 2, dtype=np.int64)
    for term, n in texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    documents, words = counts[-2:].tolist()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in counts[:-2].tolist()]
    numbers = [np.array([known[t] for t in each], dtype=np.int64) for each in own]
    return Queries(known, np.array(weights, dtype=np.int64), [x[np.argsort(counts[x], kind="stable")] for x in numbers],
                   documents, words)


def _search(queries: Queries, most: int):
    def postings(segment: _Segment, doc_id: int, text: bytes | None) -> None:
        words = terms_of(text)
        numbers = np.fromiter(map(queries.known.get, words, repeat(-1)), np.int64, len(words))
        terms, counts = np.unique(numbers[numbers >= 0], return_counts=True)
        if len(terms):
            length = 10 + 90 * len(words) * queries.documents // queries.words
            segment.ids.append(doc_id)
            segment.terms.append(terms)
            segment.scores.append(queries.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length)))
            segment.size += len(terms)

    def score(segment: _Segment, best: list[tuple[np.ndarray, np.ndarray]]) -> None:
        terms, scores = np.concatenate(segment.terms), np.concatenate(segment.scores)
        docs = np.repeat(np.arange(len(segment.ids)), [len(x) for x in segment.terms])
        order = np.argsort(terms, kind="stable")
        terms, scores, docs = terms[order], scores[order], docs[order]
        starts = np.searchsorted(terms, np.arange(len(queries.weights) + 1))
        bounds = np.zeros(len(queries.weights), dtype=np.int64)
        present = np.flatnonzero(np.diff(starts))
        bounds[present] = np.maximum.reduceat(scores, starts[present])
        ids = np.array(segment.ids, dtype=np.int64)
        for query, own in enumerate(queries.terms):
            so_far, names = best[query]
            least = int(so_far[-1]) if len(so_far) == most else 1
            found, reached = best_of_segment(own, starts, docs, scores, bounds, len(ids), most, least)
            if len(found):
                best[query] = _top(np.concatenate([so_far, reached]), np.concatenate([names, ids[found]]), most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, dtype=np.int64)
        best, segment = [(none, none)] * len(queries.terms), _Segment()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                postings(segment, doc_id, text.as_py())
                if segment.size >= SEGMENT_POSTINGS:
                    score(segment, best)
                    segment = _Segment()
        if segment.ids:
            score(segment, best)
        numbers = np.repeat(np.arange(len(best)), [len(x) for x, _ in best])
        yield pa.record_batch([pa.array(numbers), *[pa.array(np.concatenate([none, *[x[i] for x in best]])) for i in (1, 0)]],
                              names=["query", "doc_id", "score"])

    return run


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """item_id, rank, doc_id, score: the ``most`` best documents for the text of each item.

    A score adds up, over the item's distinct terms, the term's weight times its
    frequency in the document, which saturates and counts less in long documents.
    Only scores above 0 are listed; equal ones go by doc_id. Null, empty and
    blank texts match nothing. Rows that repeat an item_id are one item with the
    terms of all; those without an id are left out. Rows that repeat a doc_id are
    ranked each; those without one count in the weights but are not ranked.
    Items are sent to the tasks in blocks of bounded size, each with its own two
    passes over the documents. Of both inputs only id and text are read.
    """
    items = items.where("item_id IS NOT NULL").groupBy("item_id").agg(
        F.array_join(F.sort_array(F.collect_list("text")), " ").cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    texts, result = docs.select("doc_id", F.col("text").cast("binary").alias("text")), None
    for block in range(blocks):
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()]
        names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(rows)], "query long, item_id long")
        found = texts.where("doc_id IS NOT NULL").mapInArrow(
            _search(_prepared(rows, texts), most), "query long, doc_id long, score long").join(F.broadcast(names), "query")
        result = found if result is None else result.unionByName(found)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return result.withColumn("rank", place).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
