"""Near-duplicate documents: MinHash signatures joined by Hamming distance.

A signature has 32 positions of 16 bits. It is cut into 8 chunks of 4, so two
signatures that differ in at most 15 positions agree in at least 3 positions of
some chunk. Each chunk is filed once under every way to leave one position out,
which finds all such pairs. Candidates are then confirmed on their full sets.

Groups of copies cost no pairs: equal sets are one class, and every class is
first compared with the smallest of its bucket. Buckets that then still hold
several components may hide further links, or just texts that share a passage.
Their classes are compared across components wherever they share one of their
rarest shingles, as two sets with enough in common always do. Sets that may
differ so much that signatures can miss them are all compared in this way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import cut_lineage
from ledgerline.llm.shingles import WordHashes, mixed, shingle_set
from ledgerline.operators.components import connected_components
from ledgerline.operators.sizing import broadcast_if_bounded

POSITIONS, CHUNK, LANES = 32, 4, 8
MOST_DIFFERENT = 2 * (POSITIONS // CHUNK) - 1
# Share of linked pairs that may have no bucket in common before signatures no longer choose what is compared.
MOST_UNFILED = 1e-5
# Document ids, of eight bytes each, that may be broadcast to choose texts.
BROADCAST_IDS = 1_000_000
# Most shingles whose counts are sent to the tasks: the most frequent of all. They decide what is compared first, not the result.
MOST_FREQUENT = 1_000_000
_SALTS = mixed(np.arange(1, POSITIONS + 1, dtype=np.uint64))[:, None]


def signature(shingles: np.ndarray) -> np.ndarray:
    """32 MinHash values of 16 bits for a non-empty set of hashes."""
    low = np.full(POSITIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        part = (shingles[at:at + 4096] ^ _SALTS) * np.uint64(0x9E3779B97F4A7C15)
        low = np.minimum(low, (part ^ (part >> np.uint64(32))).min(axis=1))
    return mixed(low).astype(np.uint16)


def signatures_suffice(percent: int) -> bool:
    """Whether sets with ``percent`` percent of their union in common practically always share a bucket."""
    same = percent / 100
    return (1 - CHUNK * same ** (CHUNK - 1) * (1 - same) - same ** CHUNK) ** LANES <= MOST_UNFILED


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, content (digest of the set), signature (eight longs of four positions)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            sizes, contents, signatures = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), width, words)
                sizes.append(len(found))
                contents.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                signatures.append(signature(found).view(np.int64) if len(found) else None)
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                                   pa.array(signatures, pa.list_(pa.int64()))],
                                  names=["doc_id", "n_shingles", "content", "signature"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        sign, "doc_id long, n_shingles long, content binary, signature array<long>")


def _different(a: str, b: str) -> Column:
    """In how many positions two signatures differ."""
    total = F.lit(0)
    for lane in range(LANES):
        bits = F.col(a)[lane].bitwiseXOR(F.col(b)[lane])
        for shift in (8, 4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        total = total + F.bit_count(bits.bitwiseAND(F.lit(0x0001000100010001)))
    return total


def _keys() -> Column:
    """The values under which a signature is filed: each chunk without each of its positions."""
    masks = [~(0xFFFF << 16 * i) & (2**64 - 1) for i in range(CHUNK)]
    masks = [m - 2**64 if m >= 2**63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(lane * CHUNK + i), F.col("signature")[lane].bitwiseAND(F.lit(mask)))
                     for lane in range(LANES) for i, mask in enumerate(masks)])


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least ``percent`` of their union in common."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            found = [shingle_set(text.as_py(), width, words).tobytes() for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select(F.col("b").alias("doc_id"))).distinct()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = texts.join(broadcast_if_bounded(wanted, BROADCAST_IDS), "doc_id", "left_semi").mapInArrow(
        sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"])
    found = cut_lineage(found)
    return (pairs.join(found.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .join(found.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long"))


def _several(filed: DataFrame) -> DataFrame:
    """The keys under which more than one component is filed."""
    return filed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("key")


def _across(classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) from different components that may have enough in common.

    Of two such sets, ordered alike, the first (100 - ``percent``) percent
    always share an element. Any order is right; the shingles that most of the
    texts hold come last, so that a common passage brings no texts together.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(
        broadcast_if_bounded(classes.select(F.col("id").alias("doc_id")), BROADCAST_IDS), "doc_id", "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            found = [shingle_set(text.as_py(), width, words) for text in batch.column("text")]
            values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(counts)], names=["key", "n"])

    counted = cut_lineage(texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 2"))
    least, left = 2**62, MOST_FREQUENT
    for power, number in sorted(counted.groupBy(F.floor(F.log2("n"))).count().collect(), reverse=True):
        left -= number
        if left < 0:
            break
        least = 2**power
    table = counted.where(F.col("n") >= least).toArrow()
    frequent, counts = table.column("key").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.argsort(frequent)
    frequent, counts = frequent[order], counts[order]

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            found, sizes = [], []
            for text in batch.column("text"):
                own = shingle_set(text.as_py(), width, words)
                sizes.append(len(own))
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
                    own = own[np.argsort(np.where(frequent[at] == own, counts[at], 0), kind="stable")]
                found.append(own[:len(own) - (len(own) * percent + 99) // 100 + 1].view(np.int64))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                                  names=["id", "size", "keys"])

    filed = texts.mapInArrow(rarest, "id long, size long, keys array<long>").join(classes, "id").select(
        "id", "component", "size", F.posexplode("keys").alias("place", "key"))
    filed = cut_lineage(filed.join(_several(filed), "key"))
    # Components first, then their members: those of one component never meet.
    # Behind the first element that two sets share, enough must be left in both.
    def enough(left_a: str, left_b: str, size_a: str, size_b: str) -> Column:
        return (100 + percent) * F.least(left_a, left_b) >= percent * (F.col(size_a) + F.col(size_b))

    filed = filed.withColumn("left", F.col("size") - F.col("place"))
    present = filed.groupBy("key", "component").agg(F.max("left").alias("left"), F.min("size").alias("size"))
    facing = present.select(F.col("key").alias("same"), F.col("component").alias("facing"),
                            F.col("left").alias("left_b"), F.col("size").alias("size_b"))
    meetings = present.join(facing, (F.col("key") == F.col("same")) & (F.col("component") < F.col("facing"))
                            & enough("left", "left_b", "size", "size_b")).select("key", "component", "facing")
    one = filed.select("key", "component", *[F.col(c).alias(f"{c}_a") for c in ("id", "size", "left")])
    two = filed.select(F.col("key").alias("same"), F.col("component").alias("other"),
                       *[F.col(c).alias(f"{c}_b") for c in ("id", "size", "left")])
    return meetings.join(one, ["key", "component"]).join(
        two, (F.col("key") == F.col("same")) & (F.col("facing") == F.col("other"))
        & enough("left_a", "left_b", "size_a", "size_b")).select(
        F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id for every document.

    Documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` percent of the union; component_id is the smallest doc_id
    that links lead to. Shorter texts are one shingle; texts without words
    (null, empty, blank) are linked with nothing. Rows that repeat a doc_id are
    one document, whose links are those of its first text; a null doc_id stays
    alone, with a null component. Of ``docs`` only doc_id and text are read.
    """
    signed = cut_lineage(_signed(docs, width))
    classes = cut_lineage(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("content").agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("size")))
    filed = classes.select("id", F.explode(_keys()).alias("key"))
    shared = filed.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("members")).where("members > 1")
    filed = cut_lineage(filed.join(shared.select("key", "first"), "key"))

    # Only likely links are tried at first; the comparison across components misses none of the others.
    a = classes.select(F.col("id").alias("a"), F.col("signature").alias("sig_a"), F.col("size").alias("size_a"))
    b = classes.select(F.col("id").alias("b"), F.col("signature").alias("sig_b"), F.col("size").alias("size_b"))
    stars = filed.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    stars = cut_lineage(stars.join(a, "a").join(b, "b").where(_different("sig_a", "sig_b") <= MOST_DIFFERENT)
                        .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")).select("a", "b"))
    links = cut_lineage(_confirmed(stars, docs, width, percent))
    groups = connected_components(links)
    suffice = signatures_suffice(percent)
    unsettled = (filed if suffice else classes.select("id")).join(
        groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    if suffice:
        unsettled = unsettled.join(_several(unsettled), "key").groupBy("id").agg(F.first("component").alias("component"))
    across = _across(cut_lineage(unsettled), docs, width, percent)
    across = cut_lineage(across.join(stars, ["a", "b"], "left_anti"))
    groups = connected_components(links.unionByName(_confirmed(across, docs, width, percent)))
    members = classes.select("content", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "content", F.coalesce("component", "id").alias("group"))
    return signed.join(members, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))
