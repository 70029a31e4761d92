"""Normalisation of raw feeds into the shapes every later job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.accounts import account_country, parse_account_list
from ledgerline.functions.timestamps import parse_feed_timestamp, utc_month
from ledgerline.schemas import NORMALIZED_COLUMNS, RAIL_PARTIES


def rail_rows(feed: DataFrame, rail: str) -> DataFrame:
    """A landed payment feed in the common shape, unusable timestamps kept.

    Parties become ``payer``/``receiver`` and the feed's id ``trade_id``;
    ``raw_timestamp`` keeps the text, ``timestamp`` is the parsed UTC instant
    (null when unusable) and ``month`` its UTC month. Text is not altered.
    """
    payer, receiver = RAIL_PARTIES[rail]
    ts = parse_feed_timestamp("timestamp")
    return feed.select(
        F.lit(rail).alias("rail"),
        F.col("id").alias("trade_id"),
        F.col(payer).alias("payer"),
        F.col(receiver).alias("receiver"),
        "amount",
        "currency",
        ts.alias("timestamp"),
        utc_month(ts).alias("month"),
        "fetched_at",
        F.col("timestamp").alias("raw_timestamp"),
    )


def normalize_rail(feed: DataFrame, rail: str) -> DataFrame:
    """Usable rows of one rail in the common schema; copies stay copies."""
    return rail_rows(feed, rail).where(F.col("timestamp").isNotNull()).select(*NORMALIZED_COLUMNS)


def normalized_transactions(sepa: DataFrame, swift: DataFrame) -> DataFrame:
    """Both rails in one schema, one row per feed row with a usable timestamp.

    Columns: rail, trade_id, payer, receiver, amount, currency, timestamp,
    month, fetched_at. Nothing is deduplicated and no rate is needed.
    """
    return normalize_rail(sepa, "sepa").unionByName(normalize_rail(swift, "swift"))


def company_accounts(companies: DataFrame) -> DataFrame:
    """Raw company records to one row per distinct (iban, company, name, address).

    The account list text is parsed (never evaluated) and exploded; records
    without accounts give no row. Repeated feed rows count once; an account
    listed under two companies, or two versions of one company id, gives two
    rows. ``country`` is the first two characters of the account.
    """
    return (companies
            .select(F.explode(parse_account_list("ibans")).alias("iban"),
                    F.col("id").alias("company_id"), "name", "address")
            .distinct()
            .withColumn("country", account_country("iban")))


def company_table(accounts: DataFrame) -> DataFrame:
    """The client-account table: accounts that occur in exactly one row of
    ``company_accounts``. Contested accounts are left out (see key checks).

    The result is dealt out anew, so that it isn't clustered by account: a join
    then makes an exchange of its own on both sides, whose skewed partitions
    adaptive execution may split. The table is small beside the payments.
    """
    columns = ["company_id", "name", "address", "country"]
    return (accounts.groupBy("iban").agg(F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in columns])
            .where(F.col("_rows") == 1).select("iban", *columns).hint("rebalance"))


def rate_table(rates: DataFrame, *within: str) -> DataFrame:
    """One row per currency: identical repeated rows count once; a currency on
    two different rows, or a null currency, is left out (see key checks). With
    further columns, such as the time of a snapshot, one row per currency within
    each of their values."""
    # All rows of a currency are copies when each rate column is either null
    # on every row or non-null with one value: one aggregation, no distinct.
    def agreed(c: str) -> F.Column:
        n_values = F.count(c)
        return (n_values == 0) | ((n_values == F.count(F.lit(1))) & (F.min(c) == F.max(c)))

    return (rates.where(F.col("currency").isNotNull()).groupBy(*within, "currency")
            .agg(F.min("usd_rate").alias("usd_rate"), F.min("eur_rate").alias("eur_rate"),
                 (agreed("usd_rate") & agreed("eur_rate")).alias("_one"))
            .where(F.col("_one"))
            .select(*within, "currency", "usd_rate", "eur_rate"))
