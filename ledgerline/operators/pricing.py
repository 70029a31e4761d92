"""Pricing: payments joined to the rate table.

The rate table has one row per currency and does not grow with the payments,
so it is broadcast behind a size check and the join never shuffles the
payments. The match is exact: case and spaces matter, null matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.accounts import account_country
from ledgerline.functions.money import convert
from ledgerline.operators.sizing import broadcast_if_bounded


def _priced(payments: DataFrame, rates: DataFrame, rate_col: str, how: str) -> DataFrame:
    small = broadcast_if_bounded(rates.select("currency", F.col(rate_col).alias("_rate")))
    return payments.join(small, on="currency", how=how)


def transaction_enriched(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Payments with a matching rate, with ``eur_amount`` (amount times
    eur_rate, null if either is null) and both parties' countries. Payments
    without a rate are dropped; copies stay copies."""
    cols = [c for c in payments.columns if c != "fetched_at"]
    return (_priced(payments, rates, "eur_rate", "inner")
            .select(*cols,
                    convert("amount", "_rate").alias("eur_amount"),
                    account_country("payer").alias("country_payer"),
                    account_country("receiver").alias("country_receiver")))


def priced_payments(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Payments whose EUR amount is known: rate matched and eur_amount not null.
    Keeps every input column plus ``eur_amount``."""
    return (_priced(payments, rates, "eur_rate", "inner")
            .withColumn("eur_amount", convert("amount", "_rate"))
            .drop("_rate")
            .where(F.col("eur_amount").isNotNull()))


def unpriced_transactions(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Payments whose currency is null or matches no rate exactly."""
    small = broadcast_if_bounded(rates.select("currency"))
    return payments.join(small, on="currency", how="left_anti").select(*payments.columns)


def convert_to_usd(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """As ``transaction_enriched`` with ``usd_amount`` from the USD rate."""
    cols = [c for c in payments.columns if c != "fetched_at"]
    return (_priced(payments, rates, "usd_rate", "inner")
            .select(*cols, convert("amount", "_rate").alias("usd_amount")))
