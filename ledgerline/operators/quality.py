"""Data-quality checks: findings are reported, records are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.normalize import rail_rows
from ledgerline.operators.records import validate_table


def _reasons(*checks: tuple[str, F.Column]) -> F.Column:
    """Sorted array of the names whose condition holds (checks given sorted)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def payment_quarantine(sepa: DataFrame, swift: DataFrame) -> DataFrame:
    """Feed payment rows that cannot be stored (no usable timestamp) or break
    the feed contract (missing party or amount), with sorted reasons."""
    rows = rail_rows(sepa, "sepa").unionByName(rail_rows(swift, "swift"))
    reasons = _reasons(("no_amount", F.col("amount").isNull()),
                       ("no_payer", F.col("payer").isNull()),
                       ("no_receiver", F.col("receiver").isNull()),
                       ("no_timestamp", F.col("timestamp").isNull()))
    return (rows.withColumn("reasons", reasons).where(F.size("reasons") > 0)
            .select("rail", "trade_id", "payer", "receiver", "amount", "currency", "raw_timestamp",
                    "fetched_at", "reasons"))


def sepa_rule_violations(sepa: DataFrame, companies: DataFrame) -> DataFrame:
    """SEPA rows that are not euro payments between client accounts.

    Each party is looked up with a left join on the client-account table;
    adaptive execution splits the partition of a hot receiver if needed."""
    clients = companies.select("iban").distinct()
    payer_known = clients.select(F.col("iban").alias("payer"), F.lit(True).alias("_payer_ok"))
    receiver_known = clients.select(F.col("iban").alias("receiver"), F.lit(True).alias("_receiver_ok"))
    rows = (sepa.select(F.col("id").alias("trade_id"), "payer", "receiver", "amount", "currency",
                        F.col("timestamp").alias("raw_timestamp"))
            .join(payer_known, "payer", "left").join(receiver_known, "receiver", "left"))
    reasons = _reasons(("currency", ~F.col("currency").eqNullSafe(F.lit("EUR"))),
                       ("payer", F.col("_payer_ok").isNull()),
                       ("receiver", F.col("_receiver_ok").isNull()))
    return (rows.withColumn("reasons", reasons).where(F.size("reasons") > 0)
            .select("trade_id", "payer", "receiver", "amount", "currency", "raw_timestamp", "reasons"))


def _key_check(candidates: DataFrame, table: str, key: str) -> DataFrame:
    return (candidates.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col(key).isNull() | (F.col("rows") >= 2))
            .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "rows"))


def company_key_violations(accounts: DataFrame) -> DataFrame:
    """Accounts that are null or listed on two or more distinct account rows."""
    return _key_check(accounts, "company", "iban")


def rate_key_violations(rates: DataFrame) -> DataFrame:
    """Currencies that are null or carried by two or more distinct rate rows;
    identical repeated rows count once."""
    return _key_check(rates.select("currency", "usd_rate", "eur_rate").distinct(), "rate", "currency")


def key_violations(accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Key values that break one-row-per-key in the company and rate tables:
    null, or carried by two or more distinct candidate rows."""
    return company_key_violations(accounts).unionByName(rate_key_violations(rates))


def _counted(rows: DataFrame, key: str, errors: str) -> DataFrame:
    """record_key, finding, rows from rows with an array of error codes."""
    return (rows.select(F.col(key).cast("string").alias("record_key"), F.explode(errors).alias("finding"))
            .groupBy("record_key", "finding").agg(F.count(F.lit(1)).alias("rows")))


def _violations(found: DataFrame) -> DataFrame:
    return found.select(F.col("key_value").alias("record_key"), F.lit("key:violation").alias("finding"), "rows")


def company_findings(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Missing fields of company records and contested accounts, with their rows."""
    return _counted(validate_table(feed, "companies"), "id", "errors").unionByName(
        _violations(company_key_violations(accounts)))


def rate_findings(feed: DataFrame) -> DataFrame:
    """Missing values of rates and contested currencies, with their rows."""
    return _counted(validate_table(feed, "exchange-rates"), "currency", "errors").unionByName(
        _violations(rate_key_violations(feed)))


def payment_findings(feed: DataFrame, rail: str) -> DataFrame:
    """Payment rows without a party, an amount or a usable timestamp, counted per id."""
    reasons = _reasons(*[(f"{name}:null", F.col(name).isNull()) for name in ("amount", "payer", "receiver")],
                       ("timestamp:unusable", F.col("timestamp").isNull()))
    return _counted(rail_rows(feed, rail).withColumn("errors", reasons), "trade_id", "errors")


def rate_consistency(rates: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Rates whose USD and EUR values disagree with the snapshot's EUR-to-USD
    rate by more than ``tolerance``; nothing when EUR has no rate."""
    reference = (rates.where(F.col("currency") == "EUR")
                 .select(F.col("usd_rate").alias("_ref"), F.lit(1).alias("_k")))
    others = rates.where((F.col("currency") != "EUR") & F.col("usd_rate").isNotNull()
                         & F.col("eur_rate").isNotNull() & (F.col("eur_rate") != 0))
    implied = F.col("usd_rate").cast("double") / F.col("eur_rate").cast("double")
    out = (others.withColumn("_k", F.lit(1)).join(F.broadcast(reference), "_k")
           .select("currency", implied.alias("implied"),
                   (implied / F.col("_ref").cast("double") - 1).alias("deviation")))
    return out.where(F.abs("deviation") > tolerance)
