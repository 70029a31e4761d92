"""Lines that many documents share, kept only in the first of them.

The repeated lines' hashes are split into shards. Each shard has a minimal
perfect hash, which gives every key a place of its own in compact arrays of
fingerprints, first documents and counts. Documents send the hashes of their
lines, packed by shard, and look them up in these arrays. The arrays of a shard
come first in its partition, so a task unpacks them once for all lines it looks up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import cut_lineage
from ledgerline.llm.shingles import mixed

LEAST_CHARS = 10
KEYS_PER_SHARD = 200_000
# Tasks that share the probes of one shard, as a very common line fills one.
SPREAD = 8
_BLANK = b" \t\n\r\x0b\x0c"


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)
    return (mixed(keys[:, 0] ^ mixed(keys[:, 1] + salt)) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays, one a level, for distinct rows of two numbers: a row's place is its bit's rank.

    A level keeps the keys that meet no other in it and hands on the rest.
    """
    levels = []
    while len(keys):
        size = 2 * len(keys)
        places = _places(keys, len(levels), size)
        alone = np.bincount(places, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[places]]
    return levels


def ranked(levels: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each level with the number of bits up to each place, for ``look_up``."""
    return [(bits, np.cumsum(bits, dtype=np.int32)) for bits in levels]


def look_up(levels: list[tuple[np.ndarray, np.ndarray]], keys: np.ndarray) -> np.ndarray:
    """Place of each key; -1 or any place for one that the hash was not built for."""
    found, open_, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, (bits, ranks) in enumerate(levels):
        places = _places(keys[open_], level, len(bits))
        hit = bits[places]
        found[open_[hit]] = before + ranks[places[hit]] - 1
        open_, before = open_[~hit], before + int(ranks[-1])
    return found


def _hashes(text: bytes | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Key and fingerprint of each countable line, their line numbers, and the number of lines."""
    lines = (text or b"").split(b"\n")
    digests, numbers = [], []
    for number, line in enumerate(lines):
        line = line.strip(_BLANK).lower()
        if len(line) >= LEAST_CHARS and (len(line) >= 4 * LEAST_CHARS or len(line.decode(errors="replace")) >= LEAST_CHARS):
            digests.append(xxhash.xxh3_128_digest(line))
            numbers.append(number)
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2), np.array(numbers, int), len(lines)


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, keys, marks: the distinct countable lines of each document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_hashes(text.as_py())[0], axis=0) for text in batch.column("text")]
            longs = pa.list_(pa.int64())
            yield pa.record_batch([batch.column("doc_id"), pa.array([x[:, 0] for x in found], longs),
                                   pa.array([x[:, 1] for x in found], longs)], names=["doc_id", "keys", "marks"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        read, "doc_id long, keys array<long>, marks array<long>")


def _index(repeated: DataFrame) -> DataFrame:
    """A row for each shard: its levels and arrays."""

    def build(part: pd.DataFrame) -> pd.DataFrame:
        keys = part[["key", "mark"]].to_numpy(np.int64).view(np.uint64)
        levels = perfect_hash(keys)
        order = np.argsort(look_up(ranked(levels), keys))
        arrays = {c: [part[c].to_numpy()[order].tobytes()] for c in ("mark", "first", "documents")}
        return pd.DataFrame({"shard": part["shard"].iloc[:1].to_numpy(), "sizes": [[len(x) for x in levels]],
                             "levels": [b"".join(np.packbits(x).tobytes() for x in levels)], **arrays})

    return repeated.groupBy("shard").applyInPandas(
        build, "shard long, sizes array<long>, levels binary, mark binary, first binary, documents binary")


def _probe(lines: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """doc_id, keys: the lines that a document loses, because an earlier one has them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, batch in enumerate(batches):
            keys = batch.column("keys").flatten().to_numpy(zero_copy_only=False)
            marks = batch.column("marks").flatten().to_numpy(zero_copy_only=False)
            ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False),
                            pc.list_value_length(batch.column("keys")).to_numpy(zero_copy_only=False))
            shard = keys % shards
            order = np.argsort(shard, kind="stable")
            cuts = np.flatnonzero(np.diff(shard[order])) + 1
            groups = [g for g in np.split(order, cuts) if len(g)]
            yield pa.record_batch(
                [pa.array([int(shard[g[0]]) for g in groups], pa.int64()),
                 pa.array([int(keys[g[0]] + turn) % SPREAD for g in groups], pa.int64()),
                 *[pa.array([x[g].tobytes() for g in groups], pa.binary()) for x in (ids, keys, marks)]],
                names=["shard", "part", "ids", "keys", "marks"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["sizes"] is not None:
                    bits, levels = np.frombuffer(row["levels"], np.uint8), []
                    for size in row["sizes"]:
                        levels.append(np.unpackbits(bits[:-(-size // 8)], count=size).astype(bool))
                        bits = bits[-(-size // 8):]
                    place, levels = (row["shard"], row["part"]), ranked(levels)
                    mark, first = (np.frombuffer(row[c], np.int64) for c in ("mark", "first"))
                # A shard without repeated lines has no arrays.
                elif place == (row["shard"], row["part"]):
                    ids, keys, marks = (np.frombuffer(row[c], np.int64) for c in ("ids", "keys", "marks"))
                    at = look_up(levels, np.column_stack([keys, marks]).view(np.uint64))
                    gone = (at >= 0) & (mark[at] == marks) & (first[at] != ids)
                    yield pa.record_batch([pa.array(ids[gone]), pa.array(keys[gone])], names=["doc_id", "key"])

    packed = lines.mapInArrow(pack, "shard long, part long, ids binary, keys binary, marks binary")
    spread = index.drop("documents").withColumn("part", F.explode(F.array(*[F.lit(i).cast("long") for i in range(SPREAD)])))
    return (packed.unionByName(spread, allowMissingColumns=True).repartition("shard", "part")
            .sortWithinPartitions("shard", "part", F.col("sizes").isNull()).mapInArrow(probe, "doc_id long, key long"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with each repeated line left only in the first that has it.

    Lines are compared trimmed and with A-Z in lower case; those under ten
    characters always stay. A line found in several documents stays, with all
    its repetitions, in the one with the smallest doc_id. Adds n_lines (before
    dropping) and n_dropped, replacing input columns of these names. A null or
    empty text is one empty line, and null stays null. Rows that share a doc_id
    are one document; rows without one keep all lines.
    """
    lines = cut_lineage(_lines(docs))
    repeated = cut_lineage(
        lines.select("doc_id", F.explode(F.arrays_zip("keys", "marks")).alias("line"))
        .groupBy(F.col("line.keys").alias("key"), F.col("line.marks").alias("mark"))
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("documents"))
        .where("first < last").drop("last"))
    parallel = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(parallel, -(-repeated.count() // KEYS_PER_SHARD))
    index = _index(repeated.withColumn("shard", F.pmod("key", F.lit(shards).cast("long"))))
    gone = _probe(lines, index, shards).groupBy("doc_id").agg(F.collect_list("key").alias("_gone"))
    kept = docs.drop("n_lines", "n_dropped").join(gone, "doc_id", "left")
    at = kept.columns.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, gone_ in zip(batch.column(at), batch.column("_gone"), strict=True):
                text = text.as_py()
                if not gone_.is_valid:
                    texts.append(text)
                    counts.append((text or "").count("\n") + 1)
                    dropped.append(0)
                    continue
                found, numbers, count = _hashes(text.encode())
                out = set(numbers[np.isin(found[:, 0], gone_.values.to_numpy())].tolist())
                texts.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in out))
                counts.append(count)
                dropped.append(len(out))
            columns = [pa.array(texts, pa.string()) if i == at else c
                       for i, c in enumerate(batch.columns) if batch.schema.names[i] != "_gone"]
            yield pa.record_batch([*columns, pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
                                  names=[n for n in batch.schema.names if n != "_gone"] + ["n_lines", "n_dropped"])

    schema = kept.drop("_gone").withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    return kept.mapInArrow(rewrite, schema).select(*docs.drop("n_lines", "n_dropped").columns, "n_lines", "n_dropped")
