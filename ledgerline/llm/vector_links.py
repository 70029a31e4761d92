"""Near-duplicate vectors: sorted projection passes, then exact counts.

Each pass orders the vectors by the signs of random projections, read as one
binary number, and compares every vector with its neighbours in that order.
Near vectors agree in most signs, so some pass brings them together; verified
pairs are united across passes. Where vectors lie dense, many share their first
signs and a pass shows each only a part of them. So every pass also measures how
likely it was to miss a neighbour of each vector. Vectors for which that is not
yet unlikely enough get further passes or, where that is cheaper, are all
compared with each other. All links lie inside the components found, and there
they are counted in full, so a large group needs no list of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import cut_lineage
from ledgerline.operators.components import connected_components

BITS = 62
# Vectors compared at once: each meets at least as many neighbours in a pass.
WINDOW = 512
# Members of a component that are compared in one group.
CHUNK = 1024
# Most vectors on each side when all are compared with all.
BLOCK = 4096
TARGET_RECALL = 0.995
# Logarithm of the normal distribution function, for values from 0 up.
_VALUES = np.linspace(0, 6, 1201)
_LOG_BELOW = np.log([(1 + math.erf(x / math.sqrt(2))) / 2 for x in _VALUES])


def passes_needed(rows: int, least: float) -> int:
    """Passes after which a pair of similarity ``least`` has met with ``TARGET_RECALL``, if vectors are spread evenly.

    A pair meets when it agrees in the first signs, as many as leave about one
    window of vectors.
    """
    shared = max(0.0, math.log2(max(rows, 1) / WINDOW)) + 1
    met = (1 - math.acos(least) / math.pi) ** shared
    return max(1, math.ceil(math.log(1 - TARGET_RECALL) / math.log(1 - met)))


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of length one, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    # Scaled first, so that very large or small components neither overflow nor vanish.
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _spanning(near: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that join what a symmetric link matrix joins: one for each row but the first of its group."""
    pairs, open_ = [], np.ones(len(near), dtype=bool)
    for root in range(len(near)):
        if not open_[root]:
            continue
        open_[root], edge = False, [root]
        while edge:
            at = edge.pop()
            new = np.flatnonzero(near[at] & open_)
            open_[new] = False
            pairs += [(at, k) for k in new.tolist()]
            edge += new.tolist()
    return pairs


def _log_missed(first: np.ndarray, own: np.ndarray, last: np.ndarray, least: float) -> np.ndarray:
    """For each row of projections, the logarithm of the chance that a neighbour was not among the rows it met.

    It met all from ``first`` to ``last`` in the sorted order, so all that share
    one sign more than it shares with either. A neighbour of similarity
    ``least`` shares a sign the more surely, the larger the projection is.
    """
    signs = own > 0
    shared = (np.logical_and.accumulate(signs == (first > 0), axis=1)
              | np.logical_and.accumulate(signs == (last > 0), axis=1))
    needed = np.concatenate([np.ones((len(own), 1), dtype=bool), shared[:, :-1]], axis=1)
    agree = np.interp(np.abs(own) * (least / math.sqrt(1 - least * least)), _VALUES, _LOG_BELOW)
    met = np.where(shared[:, -1], 0.0, np.exp((agree * needed).sum(axis=1)))
    return np.log1p(-np.minimum(met, 1 - 1e-9))


def _sorted_pass(vectors: DataFrame, turns: range, least: float, seed: int) -> DataFrame:
    """Verified pairs (a, b) from these passes; of each window only as many as join its groups.

    Rows without b hold ``missed``: what ``_log_missed`` gives for vector a in one pass.
    """

    def planes(turn: int, width: int) -> np.ndarray:
        return np.random.default_rng([seed, turn]).standard_normal((width, BITS))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit(batch.column("vector"))
            for turn in turns:
                keys = ((unit @ planes(turn, unit.shape[1]) > 0) * (2 ** np.arange(BITS - 1, -1, -1, dtype=np.int64))).sum(axis=1)
                yield pa.record_batch([pa.array(np.full(len(keys), turn)), pa.array(keys), *batch.columns],
                                      names=["turn", "key", "id", "vector"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Turn, ids and vectors of ``WINDOW`` rows at a time, fewer only where a turn ends."""
        turn, ids, rows = None, np.zeros(0, np.int64), None
        for batch in batches:
            turns = batch.column("turn").to_numpy()
            for part in np.split(np.arange(len(turns)), np.flatnonzero(np.diff(turns)) + 1):
                piece = batch.slice(int(part[0]), len(part))
                names, unit = piece.column("id").to_numpy(), _unit(piece.column("vector"))
                if turns[part[0]] == turn:
                    names, unit = np.concatenate([ids, names]), np.concatenate([rows, unit])
                elif len(ids):
                    yield turn, ids, rows
                turn, full = int(turns[part[0]]), len(names) // WINDOW * WINDOW
                for at in range(0, full, WINDOW):
                    yield turn, names[at:at + WINDOW], unit[at:at + WINDOW]
                ids, rows = names[full:], unit[full:]
        if len(ids):
            yield turn, ids, rows

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(a: np.ndarray, b: np.ndarray | None, missed: np.ndarray | None) -> pa.RecordBatch:
            columns = [pa.nulls(len(a), kind) if x is None else pa.array(x, kind)
                       for x, kind in ((a, pa.int64()), (b, pa.int64()), (missed, pa.float64()))]
            return pa.record_batch(columns, names=["a", "b", "missed"])

        def measured(before: tuple | None, here: tuple, after: tuple) -> pa.RecordBatch:
            return rows(here[0], None, _log_missed((before or here)[2][0], here[2], after[2][-1], least))

        turn = before = here = normals = None
        for number, ids, unit in windows(batches):
            if number != turn:
                if here:
                    yield measured(before, here, here)
                turn, before, here, normals = number, None, None, planes(number, unit.shape[1])
            now = ids, unit, unit @ normals
            # Each step sees the window before it.
            names, both = (np.concatenate([here[i], now[i]]) if here else now[i] for i in (0, 1))
            pairs = np.array(_spanning(both @ both.T >= least), dtype=np.int64).reshape(-1, 2)
            yield rows(names[pairs[:, 0]], names[pairs[:, 1]], None)
            if here:
                yield measured(before, here, now)
            before, here = here, now
        if here:
            yield measured(before, here, here)

    filed = vectors.select("id", "vector").mapInArrow(file, "turn long, key long, id long, vector array<double>")
    return (filed.repartitionByRange("turn", "key", "id").sortWithinPartitions("turn", "key", "id")
            .mapInArrow(compare, "a long, b long, missed double"))


def _all_pairs(vectors: DataFrame, rows: int, least: float) -> DataFrame:
    """Pairs (a, b) that join what links of (id, vector, component) join across components.

    Every two blocks of vectors meet in a group of their own. A component larger
    than a block has blocks to itself, which need not meet each other.
    """
    size = min(BLOCK, rows // 8 + 1)
    sizes = vectors.groupBy("component").agg(F.count("*").alias("size"))
    own = F.when(F.col("size") > size, F.col("component"))
    parts = F.ceil(F.when(F.col("size") > size, F.col("size")).otherwise(F.lit(rows)) / size)
    placed = cut_lineage(vectors.join(sizes, "component").select(
        "id", "vector", "component", own.alias("owner"), F.pmod(F.xxhash64("id"), parts).alias("part")).withColumn(
        "block", F.xxhash64("owner", "part")))
    blocks = placed.select("block", "owner").distinct()
    one, two = [blocks.select(F.col("block").alias(f"block_{s}"), F.col("owner").alias(f"owner_{s}")) for s in "ab"]
    meetings = cut_lineage(one.join(two, (F.col("block_a") <= F.col("block_b")) & F.coalesce(
        F.col("owner_a") != F.col("owner_b"), F.lit(True))).select("block_a", "block_b"))

    def between(one: pd.DataFrame, two: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 2), np.int64)]
        if len(one) and len(two):
            left, right = (_unit(pa.array(x["vector"].tolist(), pa.list_(pa.float64()))) for x in (one, two))
            for at in range(0, len(one), WINDOW):
                near = left[at:at + WINDOW] @ right.T >= least
                near &= one["component"].to_numpy()[at:at + WINDOW, None] != two["component"].to_numpy()
                a, b = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                square = np.zeros((len(a) + len(b),) * 2, dtype=bool)
                square[:len(a), len(a):] = near[np.ix_(a, b)]
                names = np.concatenate([one["id"].to_numpy()[at + a], two["id"].to_numpy()[b]])
                found.append(names[np.array(_spanning(square | square.T), dtype=np.int64).reshape(-1, 2)])
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    sides = [placed.select(*[F.col(c).alias(c) for c in ("id", "vector", "component")], F.col("block").alias(f"block_{s}"))
             .join(meetings, f"block_{s}").groupBy("block_a", "block_b") for s in "ab"]
    return sides[0].cogroup(sides[1]).applyInPandas(between, "a long, b long")


def _components(vectors: DataFrame, rows: int, least: float, seed: int) -> DataFrame:
    """node, component of all linked vectors among these ``rows`` of (id, vector)."""
    enough = math.log(1 - TARGET_RECALL)
    left, links = vectors.select("id", "vector", F.lit(0.0).alias("missed")), None
    done, passes = 0, passes_needed(rows, least)
    while True:
        found = cut_lineage(_sorted_pass(left, range(done, done + passes), least, seed))
        pairs = found.where("b IS NOT NULL").select("a", "b")
        links, done = pairs if links is None else links.unionByName(pairs), done + passes
        # A pair has met surely enough when that holds for one of its two, so only the others go on.
        missed = found.where("b IS NULL").groupBy(F.col("a").alias("id")).agg(F.sum("missed").alias("more"))
        left = cut_lineage(left.join(missed, "id").select("id", "vector", (F.col("missed") + F.col("more")).alias("missed"))
                           .where(F.col("missed") > enough))
        rows, mean = left.agg(F.count("*"), F.avg("missed")).first()
        if not rows:
            return connected_components(links)
        needed = done * (enough / min(mean, -1e-9) - 1)
        # A pass moves each vector once, comparing all with all once for each block.
        if needed * BLOCK >= rows:
            break
        passes = min(done, math.ceil(needed))
    groups = connected_components(links)
    left = left.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "vector", F.coalesce("component", "id").alias("component"))
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(
        _all_pairs(left, rows, least)))


def _counted(members: DataFrame, rows: int, least: float) -> DataFrame:
    """id, links: linked vectors inside the component, each class of equal vectors by its size.

    Components of up to ``CHUNK`` members are counted whole, many in a group.
    Larger ones are cut into chunks. Two chunks whose centres and radii put
    every pair within the angle, or none, are settled by their totals; only the
    others are compared vector by vector.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    placed = members.join(sizes, "component").withColumn("chunks", F.ceil(F.col("size") / CHUNK)).withColumn(
        "chunk", F.pmod(F.xxhash64("id"), "chunks"))
    placed = cut_lineage(placed.withColumn("group", F.when(F.col("chunks") > 1, F.xxhash64("component", "chunk")).otherwise(
        F.pmod(F.xxhash64("component"), F.lit(rows // (4 * CHUNK) + 1)))))

    def stacked(vectors: pd.Series) -> np.ndarray:
        return _unit(pa.array(vectors.tolist(), pa.list_(pa.float64())))

    def inside(part: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, one in part.groupby(["component", "chunk"]):
            unit = stacked(one["vector"])
            links.append(pd.DataFrame({"id": one["id"], "links": ((unit @ unit.T >= least) @ one["copies"].to_numpy()) - 1}))
        return pd.concat(links)

    def outline(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (component, chunk), one in part.groupby(["component", "chunk"]):
            unit = stacked(one["vector"])
            centre = unit.mean(axis=0)
            centre = centre / (np.linalg.norm(centre) or 1.0)
            found.append((component, chunk, centre.tolist(), float(np.arccos(np.clip(unit @ centre, -1, 1)).max()),
                          int(one["copies"].sum())))
        return pd.DataFrame(found, columns=["component", "chunk", "centre", "radius", "copies"])

    def between(keys: tuple, one: pd.DataFrame, two: pd.DataFrame) -> pd.DataFrame:
        if not len(one) or not len(two):
            return pd.DataFrame({"id": [], "links": []}).astype("int64")
        near = stacked(one["vector"]) @ stacked(two["vector"]).T >= least
        return pd.DataFrame({"id": one["id"], "links": near @ two["copies"].to_numpy()})

    own = placed.groupBy("group").applyInPandas(inside, "id long, links long")
    large = placed.where("chunks > 1")
    shapes = cut_lineage(large.groupBy("group").applyInPandas(
        outline, "component long, chunk long, centre array<double>, radius double, copies long"))
    one, two = [shapes.select("component", *[F.col(c).alias(f"{c}_{s}") for c in ("chunk", "centre", "radius", "copies")])
                for s in "ab"]
    cosine = F.aggregate(F.zip_with("centre_a", "centre_b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    angle, reach, slack = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))), F.col("radius_a") + F.col("radius_b"), 1e-6
    pairs = cut_lineage(one.join(two, "component").where("chunk_a <> chunk_b").select(
        "component", "chunk_a", "chunk_b", "copies_b",
        F.when(angle + reach < math.acos(least) - slack, "all").when(angle - reach > math.acos(least) + slack, "none")
        .otherwise("some").alias("linked")))
    whole = pairs.where("linked = 'all'").groupBy("component", F.col("chunk_a").alias("chunk")).agg(
        F.sum("copies_b").alias("links"))
    whole = large.join(whole, ["component", "chunk"]).select("id", "links")
    unclear = pairs.where("linked = 'some'").select("component", "chunk_a", "chunk_b")
    # New names for the columns: the two sides come from one table.
    sides = [large.select(*[F.col(c).alias(c) for c in ("component", "id", "vector", "copies")],
                          F.col("chunk").alias(f"chunk_{s}")).join(unclear, ["component", f"chunk_{s}"]).groupBy(
        "component", "chunk_a", "chunk_b") for s in "ab"]
    some = sides[0].cogroup(sides[1]).applyInPandas(between, "id long, links long")
    return own.unionByName(whole).unionByName(some).groupBy("id").agg(F.sum("links").alias("links"))


def link_vectors(vectors: DataFrame, least: float = 0.9, seed: int = 11) -> DataFrame:
    """vec_id, n_links, component_id for every vector of (vec_id, embedding).

    Two vectors are linked when their cosine is at least ``least``; n_links
    counts the others linked directly, component_id is the smallest vec_id that
    links lead to. Vectors that are null, empty, zero or hold a null or
    non-finite component are linked with nothing, nor are those of different
    lengths with each other. Rows that repeat a vec_id are counted as vectors
    of their own and share the larger count. A null vec_id stays alone.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.coalesce(F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) \
        & F.exists(numbers, lambda x: x != 0)
    # Equal vectors are one class, recognised by a 128-bit digest.
    keyed = vectors.where(usable & F.col("vec_id").isNotNull()).select("vec_id", numbers.alias("vector")).withColumns(
        {"low": F.xxhash64("vector"), "high": F.xxhash64(F.lit(1), "vector")})
    classes = cut_lineage(keyed.groupBy("low", "high").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    sizes = classes.groupBy(F.size("vector").alias("width")).count().collect()
    result = None
    for width, rows in sizes:
        same = classes.where(F.size("vector") == width)
        groups = _components(same, rows, least, seed)
        members = same.select("id", "vector", "copies").join(groups.withColumnRenamed("node", "id"), "id")
        links = _counted(members, rows, least)
        found = (same.select("low", "high", "id", "copies").join(groups.withColumnRenamed("node", "id"), "id", "left")
                 .join(links, "id", "left")
                 .select("low", "high", F.coalesce("links", F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "id").alias("component_id")))
        result = found if result is None else result.unionByName(found)
    every = vectors.select("vec_id")
    if result is None:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    best = keyed.select("vec_id", "low", "high").join(result, ["low", "high"]).groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return every.join(best, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
