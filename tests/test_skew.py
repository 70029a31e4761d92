"""A made-up feed where one account takes part in a third of all payments:
results stay exact however the work is split."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.ordered import running_totals
from ledgerline.operators.normalize import company_accounts, company_table
from ledgerline.sources.feeds import Feeds
from tests.feeds import d, write_feeds

UTC = dt.timezone.utc
HOT = "NL00HOT0000000000"


@pytest.fixture(scope="module")
def hot_folder(spark):
    rng = random.Random(5)
    base = dt.datetime(2022, 1, 1, tzinfo=UTC)
    sepa = []
    for k in range(3000):
        at = base + dt.timedelta(minutes=rng.randrange(60 * 24 * 90))
        other = f"DE{rng.randrange(200):02d}OTHER"
        payer, receiver = (other, HOT) if k % 3 == 0 else (other, f"FR{rng.randrange(50):02d}X")
        if k % 17 == 0:
            payer, receiver = HOT, other
        text = at.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        sepa.append((f"{k:09d}", payer, receiver, d(rng.randrange(1, 10_000) / 100), "EUR", text,
                     at + dt.timedelta(minutes=5)))
    companies = [(1, "Hot Co", "1 Road", f"['{HOT}']"), (2, "Other Co", "2 Road", "['DE01OTHER', 'DE02OTHER']")]
    return write_feeds(spark, companies, [("EUR", d(1.1), d(1))], sepa), sepa


def test_statement_of_hot_account(spark, hot_folder):
    folder, sepa = hot_folder
    legs = []
    for trade_id, payer, receiver, amount, _, text, _ in sepa:
        if payer == HOT:
            legs.append((text, trade_id, payer, receiver, 0, -amount))
        if receiver == HOT:
            legs.append((text, trade_id, payer, receiver, 1, amount))
    legs.sort()
    running, want = Decimal(0), []
    for leg in legs:
        running += leg[-1]
        want.append((leg[1], running))
    got = sorted(((r["seq"], r["trade_id"], r["running_balance"])
                  for r in jobs.account_statement(spark, folder, account=HOT).collect()))
    assert [(t, b) for _, t, b in got] == want
    assert [s for s, _, _ in got] == list(range(1, len(want) + 1))


def test_running_totals_agree_with_a_plain_sum(spark):
    """100,000 rows with every column kept, twice."""
    rows = (spark.range(100_000).withColumn("at", F.pmod(F.xxhash64("id"), F.lit(5000)))
            .withColumn("v", (F.col("id") % 13 - 6).cast("decimal(10,2)")).withColumn("note", F.lit("kept")))
    plain, total = {}, Decimal(0)
    for seq, r in enumerate(sorted(rows.collect(), key=lambda r: (r["at"], r["id"])), 1):
        total += r["v"]
        plain[r["id"]] = (seq, total)
    for _ in range(2):
        got = running_totals(rows, [F.col("at"), F.col("id")], "v", F.floor(F.col("at") / 100)).collect()
        assert {r["id"]: (r["seq"], r["running_total"]) for r in got} == plain


def test_company_join_splits_a_hot_account(spark, hot_folder):
    """The company table is joined by an exchange that adaptive execution may split."""
    companies = Feeds(spark, hot_folder[0]).companies
    table = company_table(company_accounts(companies))
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        payments = spark.range(0, 60_000, 1, 6).select(
            F.when(F.col("id") % 3 > 0, HOT).otherwise(F.concat(F.lit("X"), "id")).alias("iban"), F.sha2(F.hex("id"), 256).alias("note"))
        joined = payments.join(table, "iban", "left")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_running_totals_many_ranges(spark):
    rows = [(i // 7, i, Decimal(i % 5) - 2) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, i int, v decimal(10,0)")
    out = running_totals(df, [F.col("i")], "v", F.floor(F.col("i") / 40)).orderBy("i").collect()
    expected = 0
    for r in out:
        expected += r["v"]
        assert r["running_total"] == expected and r["seq"] == r["i"] + 1


def test_balances_with_hot_account(spark, hot_folder):
    folder, sepa = hot_folder
    want = Decimal(0)
    for _, payer, receiver, amount, _, _, _ in sepa:
        want += (amount if receiver == HOT else 0) - (amount if payer == HOT else 0)
    got = {r["account"]: r["sum"] for r in jobs.account_balance_by_transaction(spark, folder).collect()}
    assert got[HOT] == want
    turnover = {r["account"]: r for r in jobs.account_turnover(spark, folder).collect()}
    assert turnover[HOT]["n_in"] == sum(1 for s in sepa if s[2] == HOT)
