"""Properties of jobs whose answer is not fixed to one value."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.functions.timestamps import parse_instant
from ledgerline.operators import intervals, normalize
from ledgerline.operators.keys import with_surrogate_key
from ledgerline.operators.legs import parties
from ledgerline.sources.feeds import Feeds


def test_distinct_counterparties_within_bounds(spark, sf001):
    i = jobs.Inputs(spark, sf001)
    exact = {r["account"]: r["n"] for r in parties(i.normalized).where(F.col("counterparty").isNotNull())
             .groupBy("account").agg(F.countDistinct("counterparty").alias("n")).collect()}
    est = {r["account"]: r["estimate"] for r in jobs.approx_distinct_counterparties(spark, sf001).collect()}
    clients = {r["iban"] for r in i.companies.collect()}
    assert set(est) == {a for a in exact if a in clients}
    errors = [abs(est[a] - exact[a]) / exact[a] for a in est]
    assert max(errors) <= 0.15
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_rank_error(spark, sf001):
    enriched = jobs.transaction_enriched(spark, sf001).where(F.col("eur_amount").isNotNull())
    values = {}
    for r in enriched.select("currency", "eur_amount").collect():
        values.setdefault(r["currency"], []).append(r["eur_amount"])
    for r in jobs.approx_amount_quantiles(spark, sf001).collect():
        v = sorted(values[r["currency"]])
        n = len(v)
        assert r["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [k + 1 for k, x in enumerate(v) if x == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf001):
    occ = Counter()
    for r in jobs.normalized_transactions(spark, sf001).select("payer", "receiver").collect():
        for a in (r["payer"], r["receiver"]):
            if a is not None:
                occ[a] += 1
    total = sum(occ.values())
    got = {r["account"]: r["share"] for r in jobs.approx_heavy_hitters(spark, sf001).collect()}
    assert {a for a, n in occ.items() if n / total >= 0.01} <= set(got)
    assert all(occ[a] / total >= 0.009 and abs(s - occ[a] / total) <= 0.001 for a, s in got.items())


def test_surrogate_key_unique_stable_and_local(spark, sf0001):
    f = Feeds(spark, sf0001)
    rows = normalize.normalized_transactions(f.sepa, f.swift)
    first = with_surrogate_key(rows).collect()
    ids = [r["id"] for r in first]
    assert None not in ids and len(set(ids)) == len(ids) == rows.count()
    again = {tuple(r) for r in with_surrogate_key(rows.repartition(3)).collect()}
    assert again == {tuple(r) for r in first}
    march = rows.where(F.col("month") == dt.date(2023, 3, 1))
    alone = {tuple(r) for r in with_surrogate_key(march).collect()}
    assert alone <= {tuple(r) for r in first}


def test_keyset_pages_cover_each_row_once(spark, sf001):
    f = Feeds(spark, sf001)
    sepa = normalize.normalize_rail(f.sepa, "sepa")
    start = parse_instant("2023-01-01T00:00:00Z")
    end = parse_instant("2023-03-31T23:59:59.999999Z")
    window = sepa.where(F.col("timestamp").between(F.lit(start), F.lit(end)))
    want = Counter(tuple(r) for r in window.collect())
    got, cursor = Counter(), start - dt.timedelta(microseconds=1)
    cols = window.columns
    for _ in range(1000):
        page = intervals.keyset_page(window, "sepa", cursor, 37).orderBy("pos").collect()
        if not page:
            break
        last = page[-1]["timestamp"]
        full = len(page) == 37
        keep = [r for r in page if not (full and r["timestamp"] == last)] if full else page
        if full and not keep:
            raise AssertionError("a timestamp group is larger than the page")
        got.update(tuple(r[c] for c in cols) for r in keep)
        cursor = max(r["timestamp"] for r in keep)
        if not full:
            break
    assert got == want


def test_trade_id_lookup_defaults_to_smallest(spark, sf0001):
    rows = jobs.trade_id_lookup(spark, sf0001).collect()
    smallest = jobs.normalized_transactions(spark, sf0001).agg(F.min("trade_id")).first()[0]
    assert rows and {r["trade_id"] for r in rows} == {smallest}


def test_all_legs_sum_to_zero(spark, sf001):
    from ledgerline.operators.legs import legs
    from ledgerline.operators.pricing import priced_payments
    i = jobs.Inputs(spark, sf001)
    total = legs(priced_payments(i.normalized, i.rates)).agg(F.sum("signed")).first()[0]
    assert total == 0
