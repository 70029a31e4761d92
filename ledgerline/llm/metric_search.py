"""Exact search for the largest inner products, in a tree of metric balls (M-tree).

A further component makes all vectors equally long. The distance from a query,
which has none there, then falls as the inner product rises, so the nearest
vectors are the best ones. The vectors are dealt to subtrees around sampled
centres. A subtree is a table of pages; each has a centre, a covering radius, its
distance from the subtree's own centre, and those of its members from the page's.

A query first searches the subtree it lies in. The score it finds there says which
other subtrees can still matter, and only those are brought to it. Within a
subtree, queries visit pages in order of their least possible distance and stop
when none can improve a result; the stored distances rule out pages and members
by the triangle inequality before anything is computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import cut_lineage
from ledgerline.operators.sizing import broadcast_if_bounded

PAGE = 256
# Components of all vectors in a subtree, and of all queries that search together.
SUBTREE_VALUES = 2**19
GROUP_VALUES = 2**20
# Vectors that may serve as centres of subtrees.
MOST_CENTRES = 1024
# Inner products up to this size are whole numbers in double precision too.
_EXACT = 2**53
_NONE = np.iinfo(np.int64).min + 1
_PAGES = ("part long, centre array<double>, radius double, parent double, ids array<long>, far array<double>, "
          "vectors array<double>")


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if the vector is null or holds a null or non-finite one."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    good = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(good, F.transform(numbers, lambda x: F.floor(x * scale).cast("double")))


def _rows(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pd.Series):
        return np.stack(column.to_numpy()).astype(np.float64)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distance(squares: np.ndarray, other: np.ndarray, products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, squares[:, None] + other - 2 * products))


def _lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """The rows with one more component, which makes each as long as the longest."""
    return np.column_stack([rows, np.sqrt(np.maximum(0, longest - (rows * rows).sum(axis=1)))])


def halves(rows: np.ndarray) -> list[np.ndarray]:
    """Row numbers in pages of up to ``PAGE``: cut in the middle between two far ends, again and again."""
    open_, pages = [np.arange(len(rows))], []
    while open_:
        at = open_.pop()
        if len(at) <= PAGE:
            pages.append(at)
            continue
        part = rows[at]
        one = part[((part - part[0]) ** 2).sum(axis=1).argmax()]
        two = part[((part - one) ** 2).sum(axis=1).argmax()]
        order = np.argsort(part @ (two - one), kind="stable")
        open_ += [at[order[:len(at) // 2]], at[order[len(at) // 2:]]]
    return pages


def _pages(part: pd.DataFrame, longest: float) -> pd.DataFrame:
    """The pages of one subtree."""
    ids, rows = part["id"].to_numpy(), _rows(part["vector"])
    lifted = _lifted(rows, longest)
    top, found = lifted.mean(axis=0), []
    for at in halves(lifted):
        centre = lifted[at].mean(axis=0)
        far = np.sqrt(((lifted[at] - centre) ** 2).sum(axis=1))
        order = np.argsort(far, kind="stable")
        found.append((part["part"].iloc[0], centre, far.max(), math.dist(centre, top), ids[at[order]], far[order], rows[at[order]].ravel()))
    # The first page's row also stands for the subtree: the mean of all its members.
    found.append((part["part"].iloc[0], top, max(x[3] + x[2] for x in found), -1.0, ids[:0], top[:0], top[:0]))
    return pd.DataFrame(found, columns=["part", "centre", "radius", "parent", "ids", "far", "vectors"])


def _better(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest scores of each row, ties by the smaller id."""
    order = np.lexsort([ids, -scores], axis=1)[:, :most]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def search(queries: pd.DataFrame, pages: pd.DataFrame, longest: float, most: int) -> pd.DataFrame:
    """query_id, vec_id, score: up to ``most`` vectors of a subtree that may be a query's best, with exact scores.

    ``queries`` has id, vector and ``least``, a score that is already assured.
    """
    ids, own = queries["id"].to_numpy(), _rows(queries["vector"])
    least = queries["least"].fillna(_NONE).to_numpy(np.int64)
    squares, slack = (own * own).sum(axis=1), 1e-6 * math.sqrt(longest) + 1e-9
    scores, names = np.full((len(ids), most), _NONE), np.zeros((len(ids), most), np.int64)

    def reach() -> np.ndarray:
        """How far away a vector may be to enter the query's result."""
        last = np.maximum(scores[:, -1], least)
        return np.where(last == _NONE, np.inf, np.sqrt(np.maximum(0, squares + longest - 2.0 * last)) + slack)

    def away(centres: np.ndarray) -> np.ndarray:
        return _distance(squares, (centres * centres).sum(axis=1), own @ centres[:, :-1].T)

    top, pages = pages[pages["parent"] < 0], pages[pages["parent"] >= 0]
    radius, parent = pages["radius"].to_numpy(), pages["parent"].to_numpy()
    # The difference of the distances from the subtree's centre is a lower bound for pages not yet looked at.
    hopeful = (np.abs(away(_rows(top["centre"])) - parent) - radius <= reach()[:, None]).any(axis=0)
    pages, radius = pages[hopeful], radius[hopeful]
    if not len(pages):
        return pd.DataFrame({"query_id": ids[:0], "vec_id": ids[:0], "score": ids[:0]})
    to_page = away(_rows(pages["centre"]))
    nearest = to_page - radius
    order = np.argsort(nearest, axis=1)
    members = [(np.asarray(i), np.asarray(f), np.asarray(v).reshape(len(i), -1))
               for i, f, v in zip(pages["ids"], pages["far"], pages["vectors"], strict=True)]
    for page in order.T:
        within = reach()
        open_ = np.flatnonzero(nearest[np.arange(len(ids)), page] <= within)
        if not len(open_):
            break
        for number in np.unique(page[open_]):
            at = open_[page[open_] == number]
            there, far, vectors = members[number]
            # Members at a distance from the centre that no query's reach touches are left out.
            low = np.searchsorted(far, (to_page[at, number] - within[at]).min())
            high = np.searchsorted(far, (to_page[at, number] + within[at]).max(), side="right")
            there, vectors = there[low:high], vectors[low:high]
            new = own[at] @ vectors.T if longest < _EXACT else own[at].astype(np.int64) @ vectors.T.astype(np.int64)
            new = np.where(ids[at, None] == there, _NONE, new.astype(np.int64))
            last = np.maximum(scores[at, -1], least[at])
            good = (new >= last[:, None]) & (new > _NONE)
            gain = np.flatnonzero(good.any(axis=1))
            used = np.flatnonzero(good.any(axis=0))
            rows = at[gain]
            new = np.where(good, new, _NONE)[np.ix_(gain, used)]
            scores[rows], names[rows] = _better(np.hstack([scores[rows], new]), np.hstack(
                [names[rows], np.broadcast_to(there[used], new.shape)]), most)
    found = scores > _NONE
    return pd.DataFrame({"query_id": np.repeat(ids, found.sum(axis=1)), "vec_id": names[found], "score": scores[found]})


def _placed(vectors: DataFrame, centres: np.ndarray, longest: float) -> DataFrame:
    """Adds ``cell``, the nearest centre's number, and ``off``, the distance of the vector as a query from that centre."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = (centres * centres).sum(axis=1)
        for batch in batches:
            rows = _rows(batch.column("vector"))
            cell = (squares - 2 * _lifted(rows, longest) @ centres.T).argmin(axis=1)
            off = np.sqrt(((np.column_stack([rows, np.zeros(len(rows))]) - centres[cell]) ** 2).sum(axis=1))
            yield pa.record_batch([*batch.columns, pa.array(cell), pa.array(off)], names=[*batch.schema.names, "cell", "off"])

    return vectors.mapInArrow(place, vectors.withColumns({"cell": F.lit(0).cast("long"), "off": F.lit(0.0)}).schema)


def _split(rows: DataFrame, most: int, name: str) -> DataFrame:
    """Adds ``name``: cells of more than ``most`` rows are dealt to several numbers. There are few cells."""
    sizes = rows.groupBy("cell").agg(F.ceil(F.count("*") / most).alias("pieces"))
    return rows.join(F.broadcast(sizes), "cell").withColumn(
        name, F.col("cell") + MOST_CENTRES * F.pmod(F.xxhash64("id"), "pieces")).drop("pieces")


def _of_width(vectors: DataFrame, width: int, rows: int, longest: float, most: int) -> DataFrame:
    """query_id, vec_id, score for vectors of one length: candidates among which each query's best are."""
    size = max(PAGE, SUBTREE_VALUES // max(1, width))
    wanted = min(MOST_CENTRES, -(-rows // size))
    sample = vectors.orderBy(F.xxhash64("id")).limit(wanted).select("vector").toArrow().column("vector").combine_chunks()
    centres = _lifted(_rows(sample), longest)
    placed = cut_lineage(_split(_placed(vectors, centres, longest), size, "part"))
    pages = cut_lineage(placed.groupBy("part").applyInPandas(lambda part: _pages(part, longest), _PAGES))

    def visit(queries: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(there):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        return search(queries, there, longest, most)

    result = "query_id long, vec_id long, score long"
    queries = placed.where("asks").withColumn("least", F.lit(None).cast("long"))
    first = cut_lineage(queries.select("part", "id", "vector", "least").groupBy("part").cogroup(pages.groupBy("part")).applyInPandas(
        visit, result))
    reached = first.groupBy(F.col("query_id").alias("id")).agg(F.min("score").alias("least"), F.count("*").alias("found"))
    queries = cut_lineage(_split(queries.drop("least").join(reached, "id", "left"), max(PAGE, GROUP_VALUES // max(1, width)), "asking")
                          .withColumn("least", F.when(F.col("found") == most, F.col("least"))))
    # The farthest from its cell's centre that any query of a group still has to look.
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    within = F.when(F.col("least").isNull(), float("inf")).otherwise(
        F.sqrt(F.greatest(F.lit(0.0), square + F.lit(longest) - 2 * F.col("least"))))
    groups = queries.groupBy("asking", "cell").agg(F.max(F.col("off") + within).alias("within"))

    def gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How far each subtree is from the centre of each cell."""
        for batch in batches:
            middle = _rows(batch.column("centre"))
            gap = np.sqrt(np.maximum(0, ((middle[:, None] - centres) ** 2).sum(axis=2))) - batch.column("radius").to_numpy()[:, None]
            yield pa.record_batch([pa.array(np.repeat(batch.column("part").to_numpy(), len(centres))),
                                   pa.array(np.tile(np.arange(len(centres)), len(middle))), pa.array(gap.ravel())], names=["part", "cell", "gap"])

    visits = pages.where("parent < 0").select("part", "centre", "radius").mapInArrow(gaps, "part long, cell long, gap double").join(
        broadcast_if_bounded(groups), "cell").where(F.col("gap") <= F.col("within") * (1 + 1e-6) + 1e-6 * math.sqrt(longest)).select(
        "asking", F.col("part").alias("there"))
    visits = cut_lineage(visits)
    asking = queries.join(visits, "asking").where("part <> there").select("asking", "there", "id", "vector", "least")
    # New names for the columns: both sides come from one table.
    asked = visits.select(*[F.col(c).alias(c) for c in ("asking", "there")]).join(pages.withColumnRenamed("part", "there"), "there")
    others = asking.groupBy("asking", "there").cogroup(asked.groupBy("asking", "there")).applyInPandas(visit, result)
    return first.unionByName(others)


def best_products(vectors: DataFrame, most: int = 20) -> DataFrame:
    """query_id, rank, vec_id, score: the ``most`` largest inner products of each query with the other vectors.

    ``vectors`` has vec_id, ``vector`` (whole numbers, see ``whole_numbers``) and
    ``asks``, whether the vector is a query too. Equal scores are ranked by
    vec_id. Vectors that are null or empty, and a null vec_id, take no part, nor
    do those longer than 2**31, whose products no long can hold; vectors of
    different lengths don't meet. Rows that repeat a vec_id are one vector, the
    least of them. Every vector is compared or ruled out by exact bounds; only
    the centres come from a sample of at most ``MOST_CENTRES`` vectors.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    usable = vectors.where("vec_id IS NOT NULL AND size(vector) > 0").select(
        F.col("vec_id").alias("id"), F.col("vector").cast("array<double>").alias("vector"), "asks").where(square < 2.0**62)
    usable = cut_lineage(usable.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    result = None
    for width, rows, longest in usable.groupBy(F.size("vector")).agg(F.count("*"), F.max(square)).collect():
        found = _of_width(usable.where(F.size("vector") == width), width, rows, longest, most)
        result = found if result is None else result.unionByName(found)
    if result is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return result.withColumn("rank", place).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
