"""Running totals over a global order without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. Instead each
row names its range, such as its day; rows are numbered and summed within each
range, and each range is shifted by the totals of the ranges before it. Only
one row per range reaches the small offset table. A range depends on the row
alone, so rows and offsets agree however Spark plans and reruns them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, order: list[Column], value: str, range_of: Column,
                   seq_name: str = "seq", total_name: str = "running_total") -> DataFrame:
    """Adds ``seq`` (1-based position in ``order``) and the running sum of
    ``value`` up to and including each row. ``order`` must be total;
    ``range_of`` must never be null and never fall along ``order``."""
    ranged = df.withColumn("_range", range_of)
    within = Window.partitionBy("_range").orderBy(*order)
    local = (ranged
             .withColumn("_local_seq", F.row_number().over(within))
             .withColumn("_local_sum", F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0))))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
               .select("_range",
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_seq_offset"),
                       F.sum("_s").over(before).alias("_sum_offset")))
    zero = F.lit(0).cast(local.schema["_local_sum"].dataType)
    return (local.join(offsets, "_range")
            .withColumn(seq_name, (F.col("_local_seq") + F.col("_seq_offset")).cast("bigint"))
            .withColumn(total_name, F.coalesce("_local_sum", zero) + F.coalesce(F.col("_sum_offset"), zero))
            .drop("_range", "_local_seq", "_local_sum", "_seq_offset", "_sum_offset"))
