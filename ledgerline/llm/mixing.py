"""Mixing sources to target weights with a low-discrepancy schedule.

Points of the golden-ratio sequence, mapped through the cumulative targets,
deal the training slots to the sources evenly at every length of prefix. The
r-th slot of a source takes the r-th block of equally many words from the
source's shuffled documents, starting over when they run out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD, cut_lineage, running_total

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 128
# Equal parts of the unit interval; each slot meets the few sources of its part.
GRID = 4096
# Slots that are ranked together.
SLOT_RANGE = 2048


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words (null text: 0). Rows that share doc_id and source are one document."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", words.alias("size")).groupBy("doc_id", "source").agg(
        F.sum("size").alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Words wanted of each source: source, source_no, source_size, target.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words; none gets over ``cap`` times its own words, and
    what is cut goes to the others by weight. The window without a partition
    holds one row for each source, not for each document.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    no = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1)
    sources = (sources.withColumn("source_no", no).withColumn("weight", weight)
               .withColumn("most", cap * F.col("source_size")))
    # Filled up in the order in which rising levels reach the caps.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy(F.lit(0))
    return (sources
            .withColumn("level", (share * F.sum("source_size").over(everyone)
                                  - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after))
            .withColumn("free", F.col("most") > F.col("level") * F.col("weight"))
            .withColumn("common", F.min_by(F.when(F.col("free"), F.col("level")),
                                           F.when(F.col("free"), F.col("most") / F.col("weight"))).over(everyone))
            .select("source", "source_no", "source_size",
                    F.coalesce(F.least(F.col("most"), F.col("common") * F.col("weight")), F.col("most")).alias("target")))


def _slots(targets: DataFrame, block_words: int) -> DataFrame:
    """source_no, slot, rank: the slots in training order, ranked within their source."""
    spark = targets.sparkSession
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    parts = (targets.where("target > 0").withColumn("high", F.sum("target").over(upto))
             .withColumn("all", F.sum("target").over(Window.partitionBy(F.lit(0))))
             .withColumn("low", (F.col("high") - F.col("target")) / F.col("all"))
             .withColumn("high", F.col("high") / F.col("all")))
    words = targets.agg(F.sum("target")).first()[0] or 0
    count = int(words // block_words)
    cells = parts.select("source_no", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * GRID), F.least(F.floor(F.col("high") * GRID), F.lit(GRID - 1)))).alias("cell"))
    points = (spark.range(count).withColumn("point", (F.col("id") + 1) * GOLDEN % 1.0)
              .withColumn("cell", F.floor(F.col("point") * GRID)))
    dealt = points.join(cells, "cell").where("point >= low AND point < high").select("source_no", F.col("id").alias("slot"))
    # A source too small to be met by any point still gets one slot, at the end.
    missed = parts.join(dealt.select("source_no").distinct(), "source_no", "left_anti").select(
        "source_no", (F.lit(count) + F.col("source_no")).alias("slot"))
    return running_total(dealt.unionByName(missed), "source_no", F.floor(F.col("slot") / SLOT_RANGE),
                         [F.col("slot")], F.lit(1), "rank")


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, cap: float = 2.0,
        block_words: int = BLOCK_WORDS, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The mix and the documents behind it.

    Returns ``(schedule, sizes)``. The schedule has a row for each piece of a
    document in a slot: slot, source, doc_id, from_word, words. ``sizes`` has
    doc_id, source, size, source_size and the source's target. Blocks of one
    source are equally long to a word, about ``block_words``. Documents without
    words are never scheduled; an empty table gives an empty schedule. Reruns
    give the same mix.
    """
    sizes = cut_lineage(document_sizes(docs))
    targets = cut_lineage(source_targets(sizes, weights, share, cap))
    sizes = (sizes.withColumn("key", F.coalesce("source", F.lit(""))).withColumn("none", F.col("source").isNull())
             .join(targets.select(F.coalesce("source", F.lit("")).alias("key"), F.col("source").isNull().alias("none"),
                                  "source_no", "source_size", "target"), ["key", "none"]).drop("key", "none"))
    shuffled = sizes.where("size > 0").withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
    placed = running_total(shuffled, "source_no", F.shiftright("order", 52), [F.col("order"), F.col("doc_id")],
                           F.col("size"), "start")
    slots = _slots(targets, block_words)
    per_source = slots.groupBy("source_no").agg(F.count("*").alias("slots"))
    step = F.round("target") / F.col("slots")
    laps = F.sequence(F.floor(F.col("low") / F.col("source_size")), F.floor((F.col("high") - 1) / F.col("source_size")))
    blocks = (slots.join(per_source.join(targets, "source_no"), "source_no")
              .withColumn("low", F.floor(F.col("rank") * step)).withColumn("high", F.floor((F.col("rank") + 1) * step))
              .where("high > low").withColumn("lap", F.explode(laps))
              .select("source_no", "slot",
                      (F.greatest("low", F.col("lap") * F.col("source_size")) - F.col("lap") * F.col("source_size")).alias("low"),
                      (F.least("high", (F.col("lap") + 1) * F.col("source_size"))
                       - F.col("lap") * F.col("source_size")).alias("high")))

    def cells(low, high):
        return F.explode(F.sequence(F.floor(low / block_words), F.floor((high - 1) / block_words)))

    words = placed.select("source_no", "source", "doc_id", "start", (F.col("start") + F.col("size")).alias("end"),
                          cells(F.col("start"), F.col("start") + F.col("size")).alias("cell"))
    blocks = blocks.withColumn("cell", cells(F.col("low"), F.col("high")))
    first = F.greatest("low", "start", F.col("cell") * block_words)
    last = F.least("high", "end", (F.col("cell") + 1) * block_words)
    schedule = (blocks.join(words, ["source_no", "cell"]).where(last > first)
                .select("slot", "source", "doc_id", (first - F.col("start")).alias("from_word"),
                        (last - first).alias("words")))
    return schedule, sizes.select("doc_id", "source", "size", "source_size", "target")
