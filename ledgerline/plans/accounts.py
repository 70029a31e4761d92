"""Account-level reports, clients and non-clients alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.accounts import account_country
from ledgerline.functions.money import zero_if_null
from ledgerline.operators.dedup import dedup_transactions
from ledgerline.operators.legs import legs, parties
from ledgerline.operators.pricing import priced_payments
from ledgerline.operators.sizing import broadcast_if_bounded


def account_turnover(normalized: DataFrame, rates: DataFrame) -> DataFrame:
    """Gross EUR flows and payment counts per account over whole priced
    payments; a self-transfer counts on both sides."""
    payments = priced_payments(dedup_transactions(normalized), rates)
    is_in, is_out = F.col("side") == 1, F.col("side") == 0
    return (legs(payments, keep=["eur_amount"]).where(F.col("account").isNotNull())
            .groupBy("account")
            .agg(F.count(F.when(is_in, 1)).alias("n_in"), F.count(F.when(is_out, 1)).alias("n_out"),
                 zero_if_null(F.sum(F.when(is_in, F.col("eur_amount")))).alias("eur_in"),
                 zero_if_null(F.sum(F.when(is_out, F.col("eur_amount")))).alias("eur_out")))


def _payments_per_account(normalized: DataFrame) -> DataFrame:
    return parties(dedup_transactions(normalized)).groupBy("account").agg(F.count(F.lit(1)).alias("payments"))


def top_accounts(normalized: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` accounts by number of whole payments (self-transfer once),
    ties by account. Only ``top`` rows ever leave the partial top-k."""
    counts = _payments_per_account(normalized)
    order = [F.col("payments").desc(), F.col("account").asc()]
    best = counts.orderBy(*order).limit(top)
    return (best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "account", "payments"))


def account_activity_span(normalized: DataFrame) -> DataFrame:
    """First and last activity, payments and active UTC months per account."""
    return (parties(dedup_transactions(normalized), keep=["timestamp", "month"])
            .groupBy("account")
            .agg(F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
                 F.count(F.lit(1)).alias("payments"), F.countDistinct("month").alias("active_months")))


def dormant_client_accounts(normalized: DataFrame, companies: DataFrame, days: int = 90) -> DataFrame:
    """Client accounts whose last whole payment lies more than ``days`` days
    before the latest payment on either rail, with their last activity.

    Activity is aggregated per account first; the latest payment is a
    one-row aggregate of those per-account results, joined back by
    broadcast."""
    span = account_activity_span(normalized)
    latest = span.agg(F.max("last_timestamp").alias("_latest")).withColumn("_k", F.lit(1))
    cutoff = F.col("_latest") - F.make_dt_interval(F.lit(days))
    clients = companies.select(F.col("iban").alias("account"), "company_id", "name")
    return (span.join(clients, "account").withColumn("_k", F.lit(1)).join(F.broadcast(latest), "_k")
            .where(F.col("last_timestamp") < cutoff)
            .select("account", "company_id", "name", "last_timestamp", "payments"))


def new_counterparties(normalized: DataFrame, companies: DataFrame) -> DataFrame:
    """Per client account and UTC month: how many counterparties it dealt
    with for the first time that month (whole payments, either direction,
    no rate needed). First contacts are found per (account, counterparty)
    pair, then counted per account and month."""
    first = (parties(dedup_transactions(normalized), keep=["month"])
             .where(F.col("counterparty").isNotNull())
             .groupBy("account", "counterparty").agg(F.min("month").alias("month")))
    clients = companies.select(F.col("iban").alias("account"), "company_id")
    return (first.groupBy("account", "month").agg(F.count(F.lit(1)).alias("new_counterparties"))
            .join(clients, "account")
            .select("account", "company_id", "month", "new_counterparties"))


def non_client_accounts(normalized: DataFrame, rates: DataFrame, companies: DataFrame) -> DataFrame:
    """Accounts in payments that are not client accounts (exact match), with
    payments taken part in and EUR volume of the priced ones."""
    payments = dedup_transactions(normalized)
    small = broadcast_if_bounded(rates.select("currency", "eur_rate"))
    valued = (payments.join(small, "currency", "left")
              .withColumn("eur_amount", F.col("amount") * F.col("eur_rate")))
    per_account = (parties(valued, keep=["eur_amount"]).groupBy("account")
                   .agg(F.count(F.lit(1)).alias("payments"),
                        zero_if_null(F.sum("eur_amount")).alias("eur_volume")))
    return (per_account.join(companies.select(F.col("iban").alias("account")), "account", "left_anti")
            .select("account", account_country("account").alias("country"), "payments", "eur_volume"))


def idle_client_accounts(normalized: DataFrame, companies: DataFrame) -> DataFrame:
    """Client accounts that are neither payer nor receiver of any payment."""
    seen = normalized.select(F.inline(F.array(F.struct(F.col("payer").alias("iban")),
                                              F.struct(F.col("receiver").alias("iban")))))
    seen = seen.where(F.col("iban").isNotNull()).distinct()
    return companies.join(seen, "iban", "left_anti").select("iban", "company_id", "name")
