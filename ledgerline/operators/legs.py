"""Payment legs: the payer's debit and the receiver's credit.

Both legs come from one scan: ``inline`` over a two-element array turns each
payment into two rows, instead of scanning the payments twice and unioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def legs(payments: DataFrame, amount: str = "eur_amount", keep: list[str] | None = None) -> DataFrame:
    """Two rows per payment: (payer, -amount, side 0) and (receiver, +amount, side 1).

    Columns: account, counterparty, signed, side, plus ``keep``. A
    self-transfer gives one leg of each sign.
    """
    keep = keep or []
    extra = [F.col(c).alias(c) for c in keep]
    debit = F.struct(F.col("payer").alias("account"), F.col("receiver").alias("counterparty"),
                     (-F.col(amount)).alias("signed"), F.lit(0).alias("side"), *extra)
    credit = F.struct(F.col("receiver").alias("account"), F.col("payer").alias("counterparty"),
                      F.col(amount).alias("signed"), F.lit(1).alias("side"), *extra)
    return payments.select(F.inline(F.array(debit, credit)))


def parties(payments: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Distinct non-null parties of each payment, one row per (payment, party).

    A self-transfer gives its account once. ``counterparty`` is the other
    party (the account itself for a self-transfer).
    """
    keep = keep or []
    extra = [F.col(c).alias(c) for c in keep]
    first = F.struct(F.col("payer").alias("account"), F.col("receiver").alias("counterparty"), *extra)
    second = F.struct(F.col("receiver").alias("account"), F.col("payer").alias("counterparty"), *extra)
    both = F.when(F.col("payer").eqNullSafe(F.col("receiver")), F.array(first)).otherwise(F.array(first, second))
    return payments.select(F.inline(both)).where(F.col("account").isNotNull())


def signed(side: Column, value: Column) -> Column:
    """Debit (side 0) negative, credit positive."""
    return F.when(side == 0, -value).otherwise(value)
