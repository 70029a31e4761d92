"""Spelling variants of words, found by their letters and led back to the commonest form.

One inserted, deleted or replaced letter changes the multiset of a word's letters
by two elements at most. The elements are dealt to four parts, so two of the parts
stay as they were: every pair of parts is a signature, and variants share one.
Words are joined on equal signatures and then compared. Words with the same few
letters would share theirs all together; since one edit also leaves the first or
the second half of a word alone, a signature counts with either half.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import cut_lineage

PARTS = 4
# Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 500_000
_RUN = re.compile("[a-zÀ-ÿ]+")


def word_counts(docs: DataFrame) -> DataFrame:
    """word, n: how often each run of letters (A-Z, a-z, U+00C0 to U+00FF) occurs, A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                   names=["word", "n"])

        found = Counter()
        for batch in batches:
            for text in batch.column("text"):
                # Bytes have lower case for A-Z alone.
                found.update(_RUN.findall((text.as_py() or b"").lower().decode()))
                if len(found) >= COUNTED_AT_ONCE:
                    yield rows()
                    found.clear()
        yield rows()

    return (docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def signatures(word: str, size: int) -> list[int]:
    """What a word shares with its variants that have ``size`` letters, at least one of each."""
    parts, seen = [""] * PARTS, Counter()
    for letter in sorted(word):
        # Repeated letters are elements of their own and go to different parts.
        parts[(ord(letter) + 3 * seen[letter]) % PARTS] += letter
        seen[letter] += 1
    half = (size - 1) // 2
    kept = [f"{i} {parts[i]} {k} {parts[k]} {size}" for i, k in combinations(range(PARTS), 2)]
    return [xxhash.xxh3_64_intdigest(f"{key} {end}") - 2**63
            for key in kept for end in (f"< {word[:half]}", f"> {word[len(word) - half:]}")]


def near_words(words: DataFrame) -> DataFrame:
    """word, near, near_n: every two words of (word, n) that one edit turns into each other, both ways round."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for longer in (0, 1):
                keys = [signatures(word, len(word) + longer) for word in batch.column("word").to_pylist()]
                rows = batch.take(pa.array([i for i, own in enumerate(keys) for _ in own], pa.int64()))
                yield pa.record_batch([*rows.columns, pa.array([bool(longer)] * len(rows)), pa.array([k for own in keys for k in own], pa.int64())],
                                      names=["word", "n", "longer", "key"])

    filed = words.select("word", "n").mapInArrow(file, "word string, n long, longer boolean, key long")
    one = filed.select("key", "longer", *[F.col(c).alias(f"{c}_a") for c in ("word", "n")])
    two = filed.where("NOT longer").select("key", *[F.col(c).alias(f"{c}_b") for c in ("word", "n")])
    pairs = (one.join(two, "key").where("(longer OR word_a < word_b) AND levenshtein(word_a, word_b, 1) = 1")
             .select("word_a", "n_a", "word_b", "n_b").distinct())
    return pairs.select(F.inline(F.array(*[
        F.struct(F.col(f"word_{x}").alias("word"), F.col(f"word_{y}").alias("near"), F.col(f"n_{y}").alias("near_n"))
        for x, y in ("ab", "ba")])))


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: the end of the chain that (word, form) starts. Chains end, since each form is commoner."""
    links = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        # Each turn doubles the steps that a link covers.
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        longer = cut_lineage(links.join(ahead, "root", "left"))
        links = longer.select("word", F.coalesce("ahead", "root").alias("root"))
        if longer.where("ahead IS NOT NULL").isEmpty():
            return links


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near, form_n for every word of the documents' texts.

    Words have at least ``least_letters`` letters and occur ``least_count``
    times over all texts. Words are near if one inserted, deleted or replaced
    letter turns one into the other; n_near counts those. A word's form is the
    commonest of them (ties: the first in code-point order), if it occurs at
    least ``ratio`` times as often, form_n times; else null. root is where forms lead to from
    the word, itself if it has none. Null and empty texts hold no words;
    repeated documents count each time. Of ``docs`` only text is read.
    """
    words = cut_lineage(word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(near, "word", "left").withColumn("best", F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best")))
    found = cut_lineage(found.select("word", F.col("best.near").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                     (-F.col("best.less")).alias("form_n")))
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
