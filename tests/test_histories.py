"""Rates by day, company versions and groups, and payments against their payer's
history. All companies, rates and payments are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from decimal import Decimal

from ledgerline import jobs, schemas
from ledgerline.operators.normalize import normalize_rail
from ledgerline.plans.companies import company_groups
from ledgerline.plans.rates import own_day_valuation
from tests.feeds import UTC, d, write_feeds


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def _payments(spark, rows):
    """Normalised SEPA payments from (trade id, payer, amount, currency, time)."""
    feed = [(i, payer, "NL01", d(amount), currency, at.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), at) for i, payer, amount, currency, at in rows]
    return normalize_rail(spark.createDataFrame(feed, schemas.SEPA_FEED), "sepa")


def test_payments_take_the_rate_of_their_day(spark):
    snapshots = spark.createDataFrame([
        ("AAA", d(1), d(2), _at("2024-01-02T06:00")), ("AAA", d(1), d(3), _at("2024-01-02T15:00")),
        ("AAA", d(1), None, _at("2024-01-03T06:00")),
        # Contested within one snapshot: the currency is left out of it.
        ("AAA", d(1), d(4), _at("2024-01-04T06:00")), ("AAA", d(2), d(4), _at("2024-01-04T06:00")),
        ("AAA", d(1), d(5), _at("2024-01-06T06:00")), ("AAA", d(1), d(5), _at("2024-01-06T06:00")),
        ("BBB", d(1), None, _at("2024-01-01T06:00")), ("CCC", d(1), d(7), _at("2024-01-08T06:00"))], schemas.RATE_SNAPSHOTS)
    times = {"before": "2024-01-01T23:59:59.999999", "morning": "2024-01-02T00:00", "null rate": "2024-01-03T12:00", "gap": "2024-01-05T23:59",
             "next": "2024-01-06T00:00", "behind": "2025-06-01T00:00"}
    rows = [(name, "P", 10, "AAA", _at(at)) for name, at in times.items()] + [("gap", "P", 10, "AAA", _at(times["gap"]))]
    rows += [("no rate", "P", 1, "BBB", _at(times["gap"])), ("null", "P", 1, None, _at(times["gap"])), ("no amount", "P", None, "CCC", _at(times["behind"])),
             ("case", "P", 1, "aaa", _at(times["gap"]))]
    got = sorted((r["trade_id"], r["eur_rate"], r["rate_fetched_at"].astimezone(UTC).day, r["eur_amount"])
                 for r in own_day_valuation(_payments(spark, rows), snapshots).collect())
    assert got == [("behind", 5, 6, 50), ("gap", 3, 2, 30), ("gap", 3, 2, 30), ("morning", 3, 2, 30), ("next", 5, 6, 50),
                   ("no amount", 7, 8, None), ("null rate", 3, 2, 30)]
    assert own_day_valuation(_payments(spark, rows), snapshots.limit(0)).count() == 0


def test_payments_keep_their_number_with_one_currency_on_most_rows(spark):
    snapshots = spark.createDataFrame([(c, d(1), d(k % 7 + 1), _at("2024-01-01T06:00") + dt.timedelta(days=k))
                                       for k in range(60) for c in ("EUR", "USD")], schemas.RATE_SNAPSHOTS)
    rng = random.Random(1)
    rows = [(str(i), "P", 1, "EUR" if i % 10 else "USD", _at("2024-01-01T00:00") + dt.timedelta(minutes=rng.randrange(100_000))) for i in range(3000)]
    got = {r["trade_id"]: r["eur_rate"] for r in own_day_valuation(_payments(spark, rows), snapshots).collect()}
    assert got == {i: min((at - _at("2024-01-01T00:00")).days, 59) % 7 + 1 for i, _, _, _, at in rows}


def test_chains_of_shared_accounts_are_one_group(spark):
    rng = random.Random(3)
    rows = [(c, f"A{c}") for c in range(40)] + [(c, f"A{c + 1}") for c in range(20)]
    rows += [(c, f"S{rng.randrange(60)}") for c in range(40, 120)] + [(c, "HOT") for c in range(200, 900)] + [(120, ""), (121, ""), (None, "A5")]
    group = {c: c for c, iban in rows if iban and c is not None}
    owners = {}
    for company, iban in rows:
        if iban and company is not None:
            owners.setdefault(iban, set()).add(company)
    for _ in group:
        for same in owners.values():
            low = min(group[c] for c in same)
            group.update({c: low for c in same})
    members, owned = company_groups(spark.createDataFrame(rows, "company_id long, iban string"))
    assert {r["company_id"]: r["group_id"] for r in members.collect()} == group
    assert {r["account"]: r["group_id"] for r in owned.collect()} == {iban: group[min(same)] for iban, same in owners.items()}


def test_a_company_version_ends_when_its_record_changes(spark):
    def page(number: int, day: int, *records: dict, status: int = 200) -> tuple:
        return (number, "companies", "/companies", status, _at(f"2024-03-{day:02d}T00:00"), json.dumps(records))

    old, new = ({"id": 1, "name": n, "address": None, "ibans": "['NL01']"} for n in ("Old", "New"))
    other = {"id": 2, "name": "Other", "address": "Road 1", "ibans": "[]"}
    pages = [page(9, 1, old, other), page(3, 2, old), page(4, 2, new, old), page(5, 5, new, other), page(8, 4, other), page(7, 6, new, {**other, "id": None}),
             page(6, 7, old, {**other, "address": "Road 2"}), page(10, 8, new, status=500)]
    want = [(1, "Old", None, 1, 5), (1, "New", None, 5, 7), (1, "Old", None, 7, None), (2, "Other", "Road 1", 1, 7), (2, "Other", "Road 2", 7, None)]
    for order in (pages, pages[::-1]):
        got = jobs.company_history(spark, write_feeds(spark, pages=order)).orderBy("company_id", "valid_from").collect()
        assert [(r["company_id"], r["name"], r["address"], r["valid_from"].astimezone(UTC).day, r["valid_to"] and r["valid_to"].astimezone(UTC).day)
                for r in got] == want


def test_unusual_payments_remove_copies_once(spark):
    at = _at("2024-01-01T00:00")
    found = jobs.unusual_payments(spark, write_feeds(
        spark, rates=[("EUR", d(1), d(1))], sepa=[("1", "A", "B", d(1), "EUR", "2024-01-01T00:00:00Z", at)],
        swift=[("1", "A", "B", d(1), "EUR", "2024-01-01T00:00:00Z", at)]))
    assert found.collect() == []
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # All uses read one shuffle by whole payment, and no frame moves along with the rows.
    assert len(re.findall(r"[+:]- Exchange hashpartitioning\([^)]*receiver", plan)) == 1 and "specifiedwindowframe(RangeFrame, -" not in plan
