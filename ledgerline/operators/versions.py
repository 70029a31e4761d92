"""Version intervals: how long each state of a record lasted, from landed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_intervals(records: DataFrame, key: str, values: list[str], at: str, order: list[str]) -> DataFrame:
    """key, the values, valid_from and valid_to for each run of equal records of a key.

    A record holds from its time ``at``; of several with one time the last in
    ``order`` counts. A record equal to the one before it (a null equals a null)
    continues its version, any other starts one, also when old values return.
    The last version of a key has no end. Rows without a key are left out.

    Records of one key and time are merged before the shuffle, so a key that
    landed very often holds only one row for each time in its window.
    """
    last = F.max(F.struct(*order, F.struct(*values).alias("_state")))["_state"]
    states = records.where(F.col(key).isNotNull()).groupBy(key, F.col(at).alias("valid_from")).agg(last.alias("_state"))
    in_time = Window.partitionBy(key).orderBy("valid_from")
    changed = F.lag("_state").over(in_time).isNull() | ~F.col("_state").eqNullSafe(F.lag("_state").over(in_time))
    return (states.withColumn("_new", changed).where("_new")
            .withColumn("valid_to", F.lead("valid_from").over(in_time))
            .select(key, *[F.col(f"_state.{v}").alias(v) for v in values], "valid_from", "valid_to"))
