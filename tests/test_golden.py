"""The hand-worked case: every report on nine payments, checked by hand."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans import balances
from tests.feeds import golden_folder


@pytest.fixture(scope="module")
def golden(spark):
    return golden_folder(spark)


def _as_dict(df, key, value):
    return {r[key]: float(r[value]) for r in df.collect()}


def test_row_counts(spark, golden):
    assert jobs.normalized_transactions(spark, golden).count() == 9
    assert jobs.transaction_enriched(spark, golden).count() == 7
    unpriced = {r["trade_id"] for r in jobs.unpriced_transactions(spark, golden).collect()}
    assert unpriced == {"t6", "t7"}


@pytest.mark.parametrize("policy, expected", [
    ("legs", {"NL01A": -60, "DE01A": 40, "FR02B": 35}),
    ("transactions", {"NL01A": -160, "DE01A": 40, "FR02B": 135}),
    ("none", {"NL01A": -260, "DE01A": 40, "FR02B": 235}),
])
def test_balance_policies(spark, golden, policy, expected):
    i = jobs.Inputs(spark, golden)
    out = balances.account_balance(i.normalized, i.rates, i.companies, dedup=policy)
    assert _as_dict(out, "account", "sum") == expected
    names = {r["account"]: r["name"] for r in out.collect()}
    assert names == {"NL01A": "Alpha", "DE01A": "Alpha", "FR02B": "Beta"}


def test_policy_diff_one_scan(spark, golden):
    rows = {r["account"]: (float(r["legs_sum"]), float(r["transactions_sum"]), float(r["none_sum"]))
            for r in jobs.balance_policy_diff(spark, golden).collect()}
    assert rows == {"NL01A": (-60, -160, -260), "FR02B": (35, 135, 235)}


def test_interacted_countries(spark, golden):
    got = [(r["account"], r["interaction_country"]) for r in jobs.interacted_countries(spark, golden).collect()]
    assert got == [("DE01A", "DE"), ("DE01A", "FR"), ("FR02B", "DE"), ("FR02B", "GB"), ("FR02B", "NL"),
                   ("GB08Y", "FR"), ("NL01A", "FR"), ("NL01A", "US"), ("US09X", "NL")]


def test_company_balance(spark, golden):
    got = {r["name"]: (float(r["income"]), float(r["expenses"]), float(r["balance"]))
           for r in jobs.company_balance(spark, golden).collect()}
    assert got == {"Alpha": (90, 210, -120), "Beta": (200, 65, 135), "Gamma": (0, 0, 0)}


def test_company_countries(spark, golden):
    got = {r["name"]: r["countries"] for r in jobs.company_countries(spark, golden).collect()}
    assert got == {"Alpha": ["CH", "DE", "FR", "US"], "Beta": ["DE", "GB", "NL"], "Gamma": []}


def test_account_statement_running_balance(spark, golden):
    rows = jobs.account_statement(spark, golden, account="DE01A").collect()
    assert [r["seq"] for r in rows] == [1, 2, 3]
    assert [float(r["signed_eur"]) for r in sorted(rows, key=lambda r: r["seq"])] == [40, -10, 10]
    assert [float(r["running_balance"]) for r in sorted(rows, key=lambda r: r["seq"])] == [40, 30, 40]


def test_internal_transfers_and_first_month(spark, golden):
    internal = jobs.internal_transfers(spark, golden).collect()
    assert {(r["trade_id"], r["company_id"]) for r in internal} == {("t3", 1)}
    first = {(r["company_id"], r["country"]): (str(r["first_month"]), r["payments"])
             for r in jobs.first_interaction_month(spark, golden).collect()}
    assert first[(1, "DE")] == ("2021-02-01", 1)
    assert first[(1, "FR")] == ("2021-01-01", 3)
    assert first[(1, "CH")] == ("2021-02-01", 2)
    assert first[(2, "NL")] == ("2021-01-01", 2)


def test_cross_border_and_top_counterparties(spark, golden):
    shares = {r["company_id"]: r["share"] for r in jobs.cross_border_share(spark, golden).collect()}
    # Alpha legs: 100+100 to FR, 40 from FR, 10+10 self (domestic), 40 from US.
    assert shares[1] == pytest.approx(280 / 300)
    top = [(r["rank"], r["counterparty"]) for r in jobs.top_counterparties(spark, golden).collect()
           if r["company_id"] == 2]
    assert sorted(top) == [(1, "NL01A"), (2, "DE01A"), (3, "GB08Y")]
