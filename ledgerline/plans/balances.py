"""Account balances under three duplicate policies, and related statements.

* ``legs`` (the classic balance view): legs equal in account and signed amount count
  once, across rails and all time; distinct payments of equal value merge.
* ``transactions``: whole duplicate payments removed first; every leg counts.
* ``none``: every landed row counts.

Legs are aggregated per account before the join with the company table, so
the join sees one row per account however busy it is; the leg-level distinct
shuffles on (account, amount), which spreads a hot account over all tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.dedup import dedup_transactions
from ledgerline.operators.legs import legs
from ledgerline.operators.ordered import running_totals
from ledgerline.operators.pricing import priced_payments, transaction_enriched

SUM_TYPE = "decimal(38,12)"


def _with_company(per_account: DataFrame, companies: DataFrame, value: str, alias: str) -> DataFrame:
    return (per_account.join(companies.select(F.col("iban").alias("account"), "name"), "account")
            .select("name", "account", F.col(value).alias(alias)))


def account_balance(normalized: DataFrame, rates: DataFrame, companies: DataFrame,
                    dedup: str = "legs", alias: str = "sum") -> DataFrame:
    """Net EUR per client account with its company name.

    ``dedup`` is ``legs`` (the classic view), ``transactions`` or ``none``.
    """
    if dedup == "legs":
        return balance_from_enriched(transaction_enriched(normalized, rates), companies, alias)
    if dedup == "transactions":
        payments = priced_payments(dedup_transactions(normalized), rates)
        per_leg = legs(payments).where(F.col("account").isNotNull())
    elif dedup == "none":
        payments = priced_payments(normalized, rates)
        per_leg = legs(payments).where(F.col("account").isNotNull())
    else:
        raise ValueError(f"unknown dedup policy {dedup!r}")
    per_account = per_leg.groupBy("account").agg(F.sum("signed").alias("_sum"))
    return _with_company(per_account, companies, "_sum", alias)


def balance_from_enriched(enriched: DataFrame, companies: DataFrame, alias: str = "sum") -> DataFrame:
    """The classic balance over enriched payments: distinct (account,
    signed EUR) legs of priced rows, summed per client account."""
    priced = enriched.where(F.col("eur_amount").isNotNull())
    per_leg = legs(priced).where(F.col("account").isNotNull()).select("account", "signed").distinct()
    per_account = per_leg.groupBy("account").agg(F.sum("signed").alias("_sum"))
    return _with_company(per_account, companies, "_sum", alias)


def month_end_balances(normalized: DataFrame, rates: DataFrame, companies: DataFrame) -> DataFrame:
    """Per client account and UTC month with legs: the month's net EUR and the
    closing balance after it, over whole priced payments.

    Legs are summed per (account, month) first; the running window is per
    account over its months only, so a busy account adds months, not rows."""
    payments = priced_payments(dedup_transactions(normalized), rates)
    monthly = (legs(payments, keep=["month"]).where(F.col("account").isNotNull())
               .groupBy("account", "month").agg(F.sum("signed").cast(SUM_TYPE).alias("net")))
    running = Window.partitionBy("account").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.join(companies.select(F.col("iban").alias("account"), "name"), "account")
            .withColumn("closing_balance", F.sum("net").over(running).cast(SUM_TYPE))
            .select("name", "account", "month", "net", "closing_balance"))


def balance_as_of(normalized: DataFrame, rates: DataFrame, companies: DataFrame,
                  instant: dt.datetime) -> DataFrame:
    """Balance per client account over whole payments strictly before ``instant``."""
    before = normalized.where(F.col("timestamp") < F.lit(instant))
    return account_balance(before, rates, companies, dedup="transactions", alias="balance")


def balance_policy_diff(normalized: DataFrame, rates: DataFrame, companies: DataFrame) -> DataFrame:
    """Client accounts whose balance depends on the duplicate policy.

    All three sums come from one scan and stay exact (decimal sums only, no
    decimal-by-count products, which Spark would round): payments are
    collapsed with their copy count, each leg is expanded back to its copies,
    and per (account, signed amount) ``legs_sum`` takes the amount once,
    ``transactions_sum`` once per payment and ``none_sum`` once per copy.
    """
    payments = priced_payments(dedup_transactions(normalized), rates)
    copies = (legs(payments, keep=["copies"]).where(F.col("account").isNotNull())
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))
    per_leg = (copies.groupBy("account", "signed")
               .agg(F.sum(F.when(F.col("_copy") == 1, F.col("signed"))).alias("_tx"),
                    F.sum("signed").alias("_none")))
    per_account = per_leg.groupBy("account").agg(
        F.sum("signed").alias("legs_sum"),
        F.sum("_tx").cast(SUM_TYPE).alias("transactions_sum"),
        F.sum("_none").cast(SUM_TYPE).alias("none_sum"))
    return (per_account.join(companies.select(F.col("iban").alias("account"), "name"), "account")
            .where(~((F.col("legs_sum") == F.col("transactions_sum"))
                     & (F.col("legs_sum") == F.col("none_sum"))))
            .select("account", "name", "legs_sum", "transactions_sum", "none_sum"))


def account_statement(normalized: DataFrame, rates: DataFrame, account: str) -> DataFrame:
    """Each EUR leg of one account in time order with a running balance.

    Ordered by timestamp, trade_id, payer, receiver, amount, currency, then
    debit before credit, nulls first. The running balance is a distributed
    prefix sum, so a very busy account is not funnelled through one task.
    """
    mine = normalized.where((F.col("payer") == account) | (F.col("receiver") == account))
    payments = priced_payments(dedup_transactions(mine), rates)
    own = (legs(payments, keep=["rail", "trade_id", "timestamp", "currency", "amount", "payer", "receiver"])
           .where(F.col("account") == account))
    order = [F.col(c).asc_nulls_first() for c in
             ("timestamp", "trade_id", "payer", "receiver", "amount", "currency", "side")]
    day = F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000))
    out = running_totals(own, order, "signed", day, seq_name="seq", total_name="running_balance")
    return out.select("seq", "rail", "trade_id", "timestamp", "counterparty", "currency", "amount",
                      F.col("signed").alias("signed_eur"),
                      F.col("running_balance").cast(SUM_TYPE).alias("running_balance"))
