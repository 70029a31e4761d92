"""Dated rate snapshots: payments at the rate of their day, changes between
snapshots, and what these do to balances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import convert, zero_if_null
from ledgerline.operators.dedup import dedup_transactions
from ledgerline.operators.normalize import rate_table
from ledgerline.operators.sizing import broadcast_if_bounded

# Rates of one currency and day that are broadcast: currencies times days, whatever the payments.
BROADCAST_DAYS = 500_000


def daily_rates(snapshots: DataFrame) -> DataFrame:
    """currency, day, eur_rate, rate_fetched_at: the rate in force at the end of every UTC day.

    The latest snapshot with a EUR rate for the currency counts, of this day or
    an earlier one. Days run from the first such snapshot to the last of all
    snapshots. Each snapshot counts as a rate refresh would store it."""
    priced = rate_table(snapshots, "fetched_at").where(F.col("eur_rate").isNotNull())
    days = (priced.groupBy("currency", F.to_date("fetched_at").alias("day"))
            .agg(F.max(F.struct("fetched_at", "eur_rate")).alias("_rate")))
    last = snapshots.agg(F.to_date(F.max("fetched_at"))).first()[0]
    following = F.lead("day", 1).over(Window.partitionBy("currency").orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last).cast("date"))
    return days.select("currency", F.col("_rate.eur_rate").alias("eur_rate"), F.col("_rate.fetched_at").alias("rate_fetched_at"),
                       "day", until.alias("_until")).withColumn("day", F.explode(F.sequence("day", "_until"))).drop("_until")


def own_day_valuation(normalized: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Payments in EUR at the rate of their own UTC day, or the last one before it.

    Rates are spread out over the days they hold, so each payment finds its
    rate by equality on currency and day, and no range join multiplies rows.
    Payments after the last snapshot take the rates of its day; those without
    an earlier rate are dropped. Copies stay copies."""
    rates = daily_rates(snapshots)
    last = snapshots.agg(F.to_date(F.max("fetched_at"))).first()[0]
    day = F.least(F.to_date("timestamp"), F.lit(last).cast("date"))
    return (normalized.withColumn("day", day).join(broadcast_if_bounded(rates, BROADCAST_DAYS), ["currency", "day"])
            .select("rail", "trade_id", "payer", "receiver", "amount", "currency", "timestamp", "month", "eur_rate",
                    "rate_fetched_at", convert("amount", "eur_rate").alias("eur_amount")))


def _latest(snapshots: DataFrame, before: int | None = None) -> int | None:
    """Microseconds of the latest snapshot, or of the latest before another."""
    at = F.unix_micros("fetched_at")
    return snapshots.agg(F.max(at if before is None else F.when(at < before, at))).first()[0]


def snapshot_pair(snapshots: DataFrame, old: dt.datetime | None = None, new: dt.datetime | None = None) -> DataFrame:
    """One row per currency of the snapshots ``old`` and ``new``, with the rates of
    both and whether it is in each (``in_old``, ``in_new``: true or null).

    By default ``new`` is the latest snapshot and ``old`` the one before it;
    without two snapshots there are no rows. Each snapshot counts as a rate
    refresh would store it: copies once, contested currencies left out."""
    def micros(at: dt.datetime) -> int:
        return (at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)

    new_at = _latest(snapshots) if new is None else micros(new)
    old_at = micros(old) if old else None if new_at is None else _latest(snapshots, new_at)

    def side(at: int | None, name: str) -> DataFrame:
        wanted = F.col("fetched_at") == F.timestamp_micros(F.lit(None if old_at is None else at).cast("bigint"))
        return rate_table(snapshots.where(wanted)).select(
            "currency", F.col("usd_rate").alias(f"{name}_usd_rate"), F.col("eur_rate").alias(f"{name}_eur_rate"),
            F.lit(True).alias(f"in_{name}"))

    return side(old_at, "old").join(side(new_at, "new"), "currency", "full")


def snapshot_changes(pair: DataFrame) -> DataFrame:
    """Currencies added, removed or changed between the snapshots of ``snapshot_pair``.
    A null rate differs from every number, but not from a null."""
    equal = (F.col("old_usd_rate").eqNullSafe(F.col("new_usd_rate"))
             & F.col("old_eur_rate").eqNullSafe(F.col("new_eur_rate")))
    change = (F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed")
              .when(~equal, "changed"))
    return (pair.withColumn("change", change).where(F.col("change").isNotNull())
            .select("currency", "change", "old_usd_rate", "new_usd_rate", "old_eur_rate", "new_eur_rate"))


def balance_revaluation(normalized: DataFrame, pair: DataFrame, companies: DataFrame) -> DataFrame:
    """Client accounts whose EUR balance differs between the snapshots of ``snapshot_pair``.

    Whole payments are valued at both rates; what a snapshot can't value adds
    nothing to its side. Only currencies whose EUR rate changed can move a
    balance, but the balances themselves need all payments. Legs are summed per
    account before the join with the companies."""
    small = broadcast_if_bounded(pair.select("currency", "old_eur_rate", "new_eur_rate"))
    valued = dedup_transactions(normalized).join(small, "currency").select(
        "payer", "receiver", F.struct(convert("amount", "old_eur_rate").alias("old"),
                                      convert("amount", "new_eur_rate").alias("new")).alias("value"))
    sides = valued.select(F.inline(F.array(
        F.struct(F.col("payer").alias("account"), (-F.col("value.old")).alias("old"), (-F.col("value.new")).alias("new")),
        F.struct(F.col("receiver").alias("account"), F.col("value.old").alias("old"), F.col("value.new").alias("new")))))
    sums = sides.where(F.col("account").isNotNull()).groupBy("account").agg(
        zero_if_null(F.sum("old")).alias("old_balance"), zero_if_null(F.sum("new")).alias("new_balance"))
    return (sums.where("old_balance <> new_balance")
            .join(companies.select(F.col("iban").alias("account"), "name"), "account")
            .select("account", "name", "old_balance", "new_balance",
                    (F.col("new_balance") - F.col("old_balance")).cast("decimal(38,12)").alias("difference")))
