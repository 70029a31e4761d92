"""Company-level reports.

Companies are the company ids of the client-account table, each with all its
accounts. Measures are first aggregated per account (additive per leg), then
joined once with the company table, so a hot account never skews the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.accounts import account_country
from ledgerline.functions.money import zero_if_null
from ledgerline.operators.components import connected_components
from ledgerline.operators.dedup import dedup_transactions
from ledgerline.operators.legs import legs, parties
from ledgerline.operators.pricing import priced_payments
from ledgerline.operators.versions import version_intervals

SUM_TYPE = "decimal(38,12)"


def _account_company(companies: DataFrame) -> DataFrame:
    return companies.select(F.col("iban").alias("account"), "company_id")


def company_balance(normalized: DataFrame, rates: DataFrame, companies: DataFrame) -> DataFrame:
    """Income, expenses and balance in EUR per company over whole priced
    payments; a payment between own accounts counts on both sides; idle
    companies at zero."""
    payments = priced_payments(dedup_transactions(normalized), rates)
    per_account = (legs(payments).where(F.col("account").isNotNull())
                   .groupBy("account")
                   .agg(F.sum(F.when(F.col("side") == 1, F.col("signed"))).alias("_in"),
                        F.sum(F.when(F.col("side") == 0, -F.col("signed"))).alias("_out")))
    # Every account of the company table, with its measures if it has any:
    # idle companies stay, and the table is read once.
    per_company = (companies.select(F.col("iban").alias("account"), "company_id", "name")
                   .join(per_account, "account", "left")
                   .groupBy("company_id")
                   .agg(F.min("name").alias("name"), F.sum("_in").alias("_in"), F.sum("_out").alias("_out")))
    income, expenses = zero_if_null(F.col("_in")), zero_if_null(F.col("_out"))
    return per_company.select("company_id", "name", income.alias("income"), expenses.alias("expenses"),
                              (income - expenses).cast(SUM_TYPE).alias("balance"))


def internal_transfers(normalized: DataFrame, companies: DataFrame) -> DataFrame:
    """Whole payments whose payer and receiver are client accounts of one
    company, self-transfers included.

    Joined first on the payer, then on (receiver, company): the second key
    pairs a hot receiver with many different companies, so it spreads."""
    payments = dedup_transactions(normalized)
    by_payer = payments.join(companies.select(F.col("iban").alias("payer"), "company_id"), "payer")
    both = by_payer.join(companies.select(F.col("iban").alias("receiver"), "company_id"),
                         ["receiver", "company_id"])
    return both.select("company_id", "rail", "trade_id", "payer", "receiver", "amount", "currency", "timestamp")


def top_counterparties(normalized: DataFrame, rates: DataFrame, companies: DataFrame,
                       top: int = 5) -> DataFrame:
    """The ``top`` counterparties per company by EUR volume in both directions.

    Volume is summed per (account, counterparty) first; the rank filter lets
    Spark keep a per-partition top-k before the window's shuffle."""
    payments = priced_payments(dedup_transactions(normalized), rates)
    per_pair = (parties(payments, keep=["eur_amount"]).where(F.col("counterparty").isNotNull())
                .groupBy("account", "counterparty").agg(F.sum("eur_amount").alias("_v")))
    volume = (per_pair.join(_account_company(companies), "account")
              .groupBy("company_id", "counterparty").agg(F.sum("_v").alias("eur_volume")))
    ranked = volume.withColumn("rank", F.row_number().over(
        Window.partitionBy("company_id").orderBy(F.col("eur_volume").desc(), F.col("counterparty").asc())))
    return ranked.where(F.col("rank") <= top).select("company_id", "rank", "counterparty", "eur_volume")


def company_currency_exposure(normalized: DataFrame, rates: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company and currency: counts and sums paid and received, in the
    currency and in EUR; own-account payments count on both sides."""
    payments = priced_payments(dedup_transactions(normalized), rates)
    per_account = (legs(payments, keep=["currency", "amount", "eur_amount"]).where(F.col("account").isNotNull())
                   .groupBy("account", "currency", "side")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount"),
                        F.sum("eur_amount").alias("_eur")))
    per_company = (per_account.join(_account_company(companies), "account")
                   .groupBy("company_id", "currency")
                   .agg(*[agg for side, tag in ((1, "in"), (0, "out")) for agg in (
                       F.sum(F.when(F.col("side") == side, F.col("_n"))).alias(f"n_{tag}"),
                       F.sum(F.when(F.col("side") == side, F.col("_amount"))).alias(f"amount_{tag}"),
                       F.sum(F.when(F.col("side") == side, F.col("_eur"))).alias(f"eur_{tag}"))]))
    return per_company.select(
        "company_id", "currency",
        F.coalesce("n_in", F.lit(0)).cast("bigint").alias("n_in"),
        F.coalesce("n_out", F.lit(0)).cast("bigint").alias("n_out"),
        zero_if_null(F.col("amount_in"), "decimal(28,4)").cast("decimal(28,4)").alias("amount_in"),
        zero_if_null(F.col("amount_out"), "decimal(28,4)").cast("decimal(28,4)").alias("amount_out"),
        zero_if_null(F.col("eur_in")).alias("eur_in"),
        zero_if_null(F.col("eur_out")).alias("eur_out"))


def monthly_company_flows(normalized: DataFrame, rates: DataFrame, companies: DataFrame) -> DataFrame:
    """Monthly inflow, outflow, net and running balance per company, for
    months with payments. The running window is per company over its months."""
    payments = priced_payments(dedup_transactions(normalized), rates)
    per_account = (legs(payments, keep=["month"]).where(F.col("account").isNotNull())
                   .groupBy("account", "month")
                   .agg(F.sum(F.when(F.col("side") == 1, F.col("signed"))).alias("_in"),
                        F.sum(F.when(F.col("side") == 0, -F.col("signed"))).alias("_out")))
    monthly = (per_account.join(_account_company(companies), "account")
               .groupBy("company_id", "month")
               .agg(zero_if_null(F.sum("_in")).alias("inflow"), zero_if_null(F.sum("_out")).alias("outflow")))
    running = Window.partitionBy("company_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.withColumn("net", (F.col("inflow") - F.col("outflow")).cast(SUM_TYPE))
            .withColumn("running_balance", F.sum("net").over(running).cast(SUM_TYPE))
            .select("company_id", "month", "inflow", "outflow", "net", "running_balance"))


def cross_border_share(normalized: DataFrame, rates: DataFrame, companies: DataFrame) -> DataFrame:
    """Share of each company's EUR leg volume exchanged with counterparties in
    another country (a null counterparty counts as another country)."""
    payments = priced_payments(dedup_transactions(normalized), rates)
    cross = (F.col("counterparty").isNull()
             | (account_country("account") != account_country("counterparty")))
    amount = F.col("eur_amount")
    per_account = (legs(payments, keep=["eur_amount"]).where(F.col("account").isNotNull())
                   .groupBy("account")
                   .agg(F.sum(amount).alias("_total"), F.sum(F.when(cross, amount)).alias("_cross")))
    per_company = (per_account.join(_account_company(companies), "account")
                   .groupBy("company_id")
                   .agg(F.sum("_total").alias("total"), zero_if_null(F.sum("_cross")).alias("cross_border")))
    share = F.when(F.col("total") != 0,
                   F.col("cross_border").cast("double") / F.col("total").cast("double"))
    return per_company.select("company_id", "total", "cross_border", share.alias("share"))


def company_groups(accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(company_id, group_id) and (account, group_id) of companies linked by shared accounts.

    ``accounts`` has iban and company_id. Companies that list one account, or are
    linked through further companies, form a group, named after its smallest
    company. Each company is linked with the smallest one of each of its
    accounts, so an account that many share gives no pairs. Empty accounts link
    nothing."""
    listed = accounts.where("iban <> '' AND company_id IS NOT NULL").select("company_id", F.col("iban").alias("account"))
    first = listed.groupBy("account").agg(F.min("company_id").alias("b"))
    found = connected_components(listed.join(first, "account").select(F.col("company_id").alias("a"), "b"))
    found = found.select(F.col("node").alias("company_id"), F.col("component").alias("group_id"))
    members = listed.select("company_id").distinct().join(found, "company_id", "left").select(
        "company_id", F.coalesce("group_id", "company_id").alias("group_id"))
    return members, first.join(members.withColumnRenamed("company_id", "b"), "b").select("account", "group_id")


def company_group_balance(normalized: DataFrame, rates: DataFrame, accounts: DataFrame) -> DataFrame:
    """Companies, accounts, income, expenses and balance in EUR per group of ``company_groups``.

    Whole priced payments count; one within a group counts on both sides. Groups
    without payments stand at zero. Payments are summed per account before they
    meet the groups."""
    payments = priced_payments(dedup_transactions(normalized), rates)
    per_account = (legs(payments).where(F.col("account").isNotNull()).groupBy("account")
                   .agg(F.sum(F.when(F.col("side") == 1, F.col("signed"))).alias("_in"),
                        F.sum(F.when(F.col("side") == 0, -F.col("signed"))).alias("_out")))
    members, owned = company_groups(accounts)
    sums = owned.join(per_account, "account", "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("accounts"), zero_if_null(F.sum("_in")).alias("income"), zero_if_null(F.sum("_out")).alias("expenses"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("companies"))
    return sizes.join(sums, "group_id").select(
        "group_id", "companies", "accounts", "income", "expenses", (F.col("income") - F.col("expenses")).cast(SUM_TYPE).alias("balance"))


def company_history(records: DataFrame, order: list[str]) -> DataFrame:
    """Each version of a company's name, address and accounts, and how long it held.

    ``records`` are company records with fetched_at; of those that landed at one
    time the last in ``order`` counts."""
    return version_intervals(records.withColumnRenamed("id", "company_id"), "company_id", ["name", "address", "ibans"],
                             "fetched_at", order)
