"""Whole-duplicate handling.

Rows equal in every payment column (rail, trade_id, payer, receiver, amount,
currency, timestamp; nulls equal) are copies of one payment; ``fetched_at``
is ignored. Rows sharing only a trade id are different payments. One
aggregation with partial (map-side) combining: copies collapse before the
shuffle and the key spreads over all payment columns, so no single account
or timestamp concentrates the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import PAYMENT_KEY


def dedup_transactions(normalized: DataFrame) -> DataFrame:
    """One row per payment with ``copies`` and ``first_fetched_at``."""
    return (normalized.groupBy(*PAYMENT_KEY)
            .agg(F.min("month").alias("month"),
                 F.count(F.lit(1)).alias("copies"),
                 F.min("fetched_at").alias("first_fetched_at"))
            .select(*PAYMENT_KEY, "month", "copies", "first_fetched_at"))


def duplicate_payments(normalized: DataFrame) -> DataFrame:
    """Payments that landed two or more times, with first and last landing."""
    return (normalized.groupBy(*PAYMENT_KEY)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"))
            .where(F.col("copies") >= 2))


def reused_trade_ids(payments: DataFrame) -> DataFrame:
    """Trade ids that a rail gave to two or more different payments."""
    return (payments.groupBy("rail", "trade_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"))
            .where(F.col("payments") >= 2))
