"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

__all__ = ["WORD", "cut_lineage", "running_total"]

# A word is a run of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def running_total(df: DataFrame, group: str, bucket: Column, order: list[Column],
                  value: Column, name: str) -> DataFrame:
    """Adds the sum of ``value`` over the earlier rows of the same group.

    ``bucket`` must rise with ``order`` and spread a group over many values:
    totals are summed inside each bucket and shifted by the earlier buckets'
    totals, so a group of any size is never sorted in one task.
    """
    rows = df.withColumn("_bucket", bucket).withColumn("_value", value)
    totals = rows.groupBy(group, "_bucket").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(group, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_shift"))
    inside = (Window.partitionBy(group, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(shifts, [group, "_bucket"])
            .withColumn(name, F.col("_inside") + F.col("_shift"))
            .drop("_bucket", "_value", "_inside", "_shift"))
