"""Money expressions. Amounts and rates stay decimal, so sums are exact and do
not depend on partition order: decimal(18,4) times decimal(18,8) is
decimal(37,12), and its sum decimal(38,12)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def convert(amount: Column | str, rate: Column | str) -> Column:
    """Amount times rate, exact and unrounded; null when either is null."""
    a = F.col(amount) if isinstance(amount, str) else amount
    r = F.col(rate) if isinstance(rate, str) else rate
    return a * r


def zero_if_null(c: Column, dtype: str = "decimal(38,12)") -> Column:
    """An empty sum as 0 of the sum's type."""
    return F.coalesce(c, F.lit(0).cast(dtype))
