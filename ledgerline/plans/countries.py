"""Counterparty countries of accounts and companies, and country-pair flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.accounts import account_country
from ledgerline.operators.dedup import dedup_transactions
from ledgerline.operators.legs import parties
from ledgerline.operators.pricing import priced_payments, transaction_enriched


def interacted_countries(normalized: DataFrame, rates: DataFrame) -> DataFrame:
    """Distinct (account, country of the other party) over priced-or-not rows
    of the rate-matched payments; nulls are ordinary values. Sorted by
    account (nulls last), then country."""
    return countries_from_enriched(transaction_enriched(normalized, rates))


def countries_from_enriched(enriched: DataFrame) -> DataFrame:
    """Distinct (account, other party's country) pairs of enriched payments,
    sorted by account (nulls last), then country."""
    pairs = enriched.select(F.inline(F.array(
        F.struct(F.col("payer").alias("account"), F.col("country_receiver").alias("interaction_country")),
        F.struct(F.col("receiver").alias("account"), F.col("country_payer").alias("interaction_country")),
    ))).distinct()
    return pairs.orderBy(F.col("account").asc_nulls_last(), F.col("interaction_country").asc_nulls_last())


def _account_countries(normalized: DataFrame) -> DataFrame:
    """Per (account, other party's country): payments and first month, from
    whole payments (a self-transfer once), null parties skipped."""
    return (parties(dedup_transactions(normalized), keep=["month"])
            .withColumn("country", account_country("counterparty"))
            .where(F.col("country").isNotNull())
            .groupBy("account", "country")
            .agg(F.count(F.lit(1)).alias("payments"), F.min("month").alias("first_month")))


def company_countries(normalized: DataFrame, companies: DataFrame) -> DataFrame:
    """Every company with the sorted distinct countries it paid or was paid
    from (no rate needed); an empty list for companies without payments."""
    per_account = _account_countries(normalized).select("account", "country")
    # Every account of the company table with its countries, if any: idle
    # companies keep an empty list, and the table is read once.
    return (companies.select(F.col("iban").alias("account"), "company_id", "name")
            .join(per_account, "account", "left")
            .groupBy("company_id")
            .agg(F.min("name").alias("name"), F.array_sort(F.collect_set("country")).alias("countries")))


def first_interaction_month(normalized: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company and counterparty country: first UTC month and number of
    whole payments (no rate needed).

    One pass: payments are aggregated per (payer, receiver) pair, each pair
    is tied to the payer's and the receiver's company, and each side gives
    (company, other party's country). A pair within one company whose two
    countries agree (self-transfers included) is counted once."""
    pairs = (dedup_transactions(normalized).groupBy("payer", "receiver")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("month").alias("_first")))
    owners = companies.select("iban", "company_id")
    tied = (pairs
            .join(owners.select(F.col("iban").alias("payer"), F.col("company_id").alias("_cp")), "payer", "left")
            .join(owners.select(F.col("iban").alias("receiver"), F.col("company_id").alias("_cr")), "receiver",
                  "left"))
    c_payer, c_receiver = account_country("payer"), account_country("receiver")
    same_twice = F.col("_cp").eqNullSafe(F.col("_cr")) & c_payer.eqNullSafe(c_receiver)
    sides = tied.select("_n", "_first", F.inline(F.array(
        F.struct(F.col("_cp").alias("company_id"), c_receiver.alias("country")),
        F.struct(F.when(~same_twice, F.col("_cr")).alias("company_id"), c_payer.alias("country")))))
    return (sides.where(F.col("company_id").isNotNull() & F.col("country").isNotNull())
            .groupBy("company_id", "country")
            .agg(F.min("_first").alias("first_month"), F.sum("_n").cast("bigint").alias("payments"))
            .select("company_id", "country", "first_month", "payments"))


def country_pair_flows(normalized: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly EUR volume and payment count per (payer country, receiver country)."""
    payments = priced_payments(dedup_transactions(normalized), rates)
    return (payments.groupBy("month", account_country("payer").alias("payer_country"),
                             account_country("receiver").alias("receiver_country"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("eur_amount").alias("eur_total")))
