"""Surrogate keys for stored payment rows.

A key must be unique even across identical rows, identical on every rerun,
and unaffected by rows of other months or by how the landed files are laid
out. It is made of rail, event time, a hash of the payment's content, and the
number of the copy. Identical rows are counted map-side and expanded again, so
the shuffle carries each payment once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import PAYMENT_KEY, TRANSACTION_COLUMNS


def with_surrogate_key(payments: DataFrame) -> DataFrame:
    """Rows of the stored-table shape (no fetched_at) with a unique ``id``."""
    micros = F.unix_micros("timestamp").cast("string")
    content = F.sha2(F.to_json(F.struct(*[F.col(c) for c in PAYMENT_KEY if c != "rail"])), 256)
    grouped = (payments.groupBy(*PAYMENT_KEY, "month").agg(F.count(F.lit(1)).alias("_copies"))
               .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))))
    key = F.concat_ws("-", F.col("rail"), micros, F.substring(content, 1, 24), F.col("_copy").cast("string"))
    return grouped.withColumn("id", key).select(*TRANSACTION_COLUMNS)
