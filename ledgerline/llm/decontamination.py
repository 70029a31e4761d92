"""Benchmark passages in documents, verbatim or edited.

Windows as long as a benchmark item are embedded by a random walk that turns
edit distance into Hamming distance: at every step the walk writes down the word
it stands on, and a random bit of that word says whether it moves on. An inserted
or deleted word throws two walks out of step only until they meet again. A few
sampled steps make a key; windows and items that share a key in any repetition
are compared by their exact edit distance in words.

Only windows that share enough three-word runs with an item are embedded. An
edit breaks at most three of them, so no passage within the distance is missed.
Items too short for an edit are looked up word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shingles import WordHashes, mixed, runs, words_of

RUN = 3
LEAST_WORDS = 6
REPETITIONS = 16
SAMPLED_STEPS = 2
# Steps of the walk that are sampled: the more edits lie before a step, the less likely two walks still agree there.
EARLY_STEPS = 16
# Words of benchmark items that are sent to the tasks at a time.
BLOCK_WORDS = 1_000_000
_LOW_BITS = np.uint64(2**20 - 1)


def allowed_edits(words: int, percent: int) -> int:
    """Edits that leave ``percent`` percent of an item intact, and so at least one run of three words.

    That many edits part an item of as many words into one more piece, one of
    which has three words; this binds only where ``percent`` is low."""
    return max(0, min(words * (100 - percent) // 100, words // RUN - 1))


def walk_keys(windows: np.ndarray, lengths: np.ndarray, repetition: int) -> np.ndarray:
    """Key of each window (a row of word hashes, zero behind its length) in one repetition.

    Each row's sampled steps depend on its length alone, so windows meet the
    item they are as long as.
    """
    rows, place = np.arange(len(windows)), np.zeros(len(windows), dtype=np.int64)
    key = mixed(lengths.astype(np.uint64))
    draws = mixed(key[:, None] + np.arange(SAMPLED_STEPS, dtype=np.uint64) + np.uint64(1000 * repetition))
    sampled = (draws % np.minimum(lengths, EARLY_STEPS)[:, None].astype(np.uint64)).astype(np.int64)
    for step in range(int(sampled.max(initial=-1)) + 1):
        word = windows[rows, np.minimum(place, windows.shape[1] - 1)]
        at = (sampled == step).any(axis=1)
        key[at] = mixed(key[at] ^ word[at])
        place += (mixed(word + np.uint64(step * 64 + repetition)) & np.uint64(1)).astype(np.int64)
    return key


def fewest_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The part of ``text`` closest to ``item``: edits, start, end (exclusive), in words."""
    steps = np.arange(len(text) + 1)
    cost, start = np.zeros(len(text) + 1, dtype=np.int64), steps.copy()
    for i, word in enumerate(item, 1):
        change, drop = cost[:-1] + (text != word), cost[1:] + 1
        new = np.concatenate([[i], np.minimum(change, drop)])
        begin = np.concatenate([[0], np.where(change <= drop, start[:-1], start[1:])])
        # Inserted words: the best earlier cell plus one for each word after it.
        lead = (new - steps) * (len(text) + 1) - steps
        best = np.minimum.accumulate(lead)
        source = np.maximum.accumulate(np.where(lead == best, steps, 0))
        cost, start = new[source] + steps - source, begin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


@dataclass(frozen=True)
class Items:
    """Benchmark items with their runs in one sorted table: run, item number, place in the item."""

    ids: list[int]
    words: list[np.ndarray]
    edits: np.ndarray
    runs: np.ndarray
    item: np.ndarray
    place: np.ndarray
    # Whether any run ends in these 20 bits: most runs of a text need no search.
    likely: np.ndarray
    # Items under LEAST_WORDS by their length: the run that is the whole item, and the item number.
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: list[int], texts: list[bytes | None], percent: int) -> Items:
        hashes = WordHashes()
        every = [(i, hashes.of(words_of(t))) for i, t in zip(ids, texts, strict=True)]
        pairs = [(i, w) for i, w in every if len(w) >= LEAST_WORDS]
        brief = [(i, w) for i, w in every if 0 < len(w) < LEAST_WORDS]
        short = {}
        for size in {len(w) for _, w in brief}:
            same = [at for at, (_, w) in enumerate(brief) if len(w) == size]
            short[size] = np.concatenate([runs(brief[at][1], size) for at in same]), np.array(same) + len(pairs)
        found = [runs(w, RUN) for _, w in pairs]
        table = np.concatenate([np.zeros(0, np.uint64), *found])
        order = np.argsort(table, kind="stable")
        likely = np.zeros(2**20, dtype=bool)
        likely[(table & _LOW_BITS).astype(np.int64)] = True
        return cls([i for i, _ in pairs + brief], [w for _, w in pairs],
                   np.array([allowed_edits(len(w), percent) for _, w in pairs], dtype=np.int64), table[order],
                   np.repeat(np.arange(len(found)), [len(x) for x in found])[order].astype(np.int64),
                   np.concatenate([np.zeros(0, np.int64), *[np.arange(len(x)) for x in found]])[order].astype(np.int64), likely, short)

    def exact(self, text: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item number, start, end, edits) of the first place of each short item."""
        found = []
        for size, (whole, item) in self.short.items():
            if len(text) >= size:
                own, first = np.unique(runs(text, size), return_index=True)
                at = np.minimum(np.searchsorted(own, whole), len(own) - 1)
                hits = own[at] == whole
                found += [(i, s, s + size, 0) for i, s in zip(item[hits].tolist(), first[at[hits]].tolist(), strict=True)]
        return found

    def near(self, text: np.ndarray) -> list[tuple[int, int, int]]:
        """(item number, first start, last start) of the windows that share enough runs with an item."""
        own = runs(text, RUN) if len(text) >= RUN else text[:0]
        hits = np.flatnonzero(self.likely[(own & _LOW_BITS).astype(np.int64)])
        low, high = (np.searchsorted(self.runs, own[hits], side=side) for side in ("left", "right"))
        count = high - low
        if not count.sum():
            return []
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, start = self.item[at], np.repeat(hits, count) - self.place[at]
        order = np.lexsort([start, item])
        item, start = item[order], start[order]
        edits = self.edits[item]
        need = np.maximum(1, np.array([len(self.words[i]) for i in item.tolist()]) - RUN + 1 - RUN * edits)
        # The need-th next hit of the same item lies within the shift that the edits allow.
        last = np.arange(len(item)) + need - 1
        inside = last < len(item)
        last = np.minimum(last, len(item) - 1)
        good = inside & (item[last] == item) & (start[last] - start <= 2 * edits)
        found: list[tuple[int, int, int]] = []
        for i, s, e in zip(item[good].tolist(), start[good].tolist(), edits[good].tolist(), strict=True):
            if found and found[-1][0] == i and s - e <= found[-1][2]:
                found[-1] = (i, found[-1][1], s + 2 * e)
            else:
                found.append((i, s - e, s + 2 * e))
        return found


def _matches(items: Items, texts: list[np.ndarray]) -> list[tuple[int, int, int, int, int]]:
    """(text number, item number, start, end, edits) of each item's best passage in each text."""
    exact = [(n, *x) for n, text in enumerate(texts) for x in items.exact(text)]
    near = [(n, *x) for n, text in enumerate(texts) for x in items.near(text)]
    owners, windows, lengths = [], [], []
    for at, (n, i, first, last) in enumerate(near):
        size = len(items.words[i])
        for start in range(max(0, first), max(0, min(last, len(texts[n]) - 1)) + 1):
            owners.append(at)
            windows.append(texts[n][start:start + size])
            lengths.append(size)
    if not owners:
        return exact
    owners, lengths = np.array(owners), np.array(lengths)
    wanted = np.array([x[1] for x in near])[owners]
    met = np.zeros(len(near), dtype=bool)
    for part in np.array_split(np.arange(len(owners)), len(owners) // 50_000 + 1):
        width = int(lengths[part].max())
        table, own = (np.zeros((len(part), width), np.uint64) for _ in range(2))
        for row, k in enumerate(part.tolist()):
            table[row, :len(windows[k])] = windows[k]
            own[row, :lengths[k]] = items.words[wanted[k]]
        for repetition in range(REPETITIONS):
            left = np.flatnonzero(~met[owners[part]])
            if not len(left):
                break
            same = (walk_keys(table[left], lengths[part[left]], repetition)
                    == walk_keys(own[left], lengths[part[left]], repetition))
            met[owners[part[left[same]]]] = True
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for (n, i, first, last), hit in zip(near, met.tolist(), strict=True):
        if hit:
            first = max(0, first)
            edits, start, end = fewest_edits(items.words[i], texts[n][first:last + len(items.words[i]) + int(items.edits[i])])
            if edits <= items.edits[i]:
                best[n, i] = min(best.get((n, i), (edits + 1, 0, 0)), (edits, first + start, first + end))
    return exact + [(n, i, start, end, edits) for (n, i), (edits, start, end) in best.items()]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, item_id, start_word, end_word, edits: the best passage of each item in each document.

    A passage counts when it takes edits of at most 100 - ``percent`` percent
    of the item's words to become the item; letter case A-Z is ignored. Items
    under six words match word for word, at their first place; null or empty
    texts match nothing. The benchmark is sent to the tasks in blocks of bounded
    size, each with its own pass over the documents. Rows that repeat an id give
    a row each. Of both inputs only id and text are read.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", F.col("text").cast("binary").alias("text"))
    words = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(words // (6 * BLOCK_WORDS)) + 1
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, item_id long, start_word long, end_word long, edits long"

    def search(block: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                found = _matches(block, [hashes.of(words_of(text.as_py())) for text in batch.column("text")])
                columns = zip(*[(ids[n], block.ids[i], *rest) for n, i, *rest in found], strict=True) if found else [[]] * 5
                yield pa.record_batch([pa.array(x, pa.int64()) for x in columns],
                                      names=["doc_id", "item_id", "start_word", "end_word", "edits"])
        return run

    result = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").toArrow()
        found = texts.mapInArrow(search(Items.of(rows["item_id"].to_pylist(), rows["text"].to_pylist(), percent)), schema)
        result = found if result is None else result.unionByName(found)
    return result
