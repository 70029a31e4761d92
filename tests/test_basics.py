"""Basic checks: each record kind accepts a valid record (names pass as
accounts: only types are checked), and each stored table keeps and finds one
row. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from ledgerline import jobs, schemas, session
from ledgerline.warehouse.store import Warehouse, write_table
from tests.feeds import write_feeds

UTC = dt.timezone.utc
NOW = "2024-05-06T07:08:09.123456Z"


def test_valid_records_have_no_errors(spark):
    at = dt.datetime(2024, 5, 6, tzinfo=UTC)
    bodies = {
        "companies": [{"id": 1, "name": "Tern & Daughters", "address": "Quay 7, Harlingen", "ibans": "NL55TERN0042424242"}],
        "exchange-rates": [{"currency": "USD", "usd_rate": 1.0, "eur_rate": 0.91}],
        "transactions/sepa": [{"id": "300100200", "amount": 41.5, "currency": "EUR", "timestamp": NOW,
                               "payer": "NL55TERN0042424242", "receiver": "FR09GULL0031313131"}],
        "transactions/swift": [{"id": "300100201", "amount": 87.25, "currency": "USD", "timestamp": NOW,
                                "sender": "NL55TERN0042424242", "beneficiary": "FR09GULL0031313131"}],
    }
    pages = [(i, feed, f"/{feed}", 200, at, json.dumps(body)) for i, (feed, body) in enumerate(bodies.items())]
    folder = write_feeds(spark, pages=pages)
    assert jobs.validate_records(spark, folder).count() == 0
    assert jobs.json_feed_scan(spark, folder).count() == 4
    accounts = [tuple(r) for r in jobs.company_scan(spark, folder).collect()]
    assert accounts == [("NL55TERN0042424242", 1, "Tern & Daughters", "Quay 7, Harlingen", "NL")]


def test_tables_store_and_find_one_row(spark):
    wh = Warehouse(spark, session.fresh_folder(spark, "test-carried"))
    wh.bootstrap()
    write_table(spark.createDataFrame([("BE77KNOT0011", 1, "Knot Works", "Quay 7, Harlingen", "BE")],
                                      schemas.COMPANY_TABLE), wh.path("company"))
    write_table(spark.createDataFrame([("USD", Decimal("1.1"), Decimal("0.97"))], schemas.RATE_TABLE),
                wh.path("rate"))
    assert wh.lookup("company", "iban", "BE77KNOT0011").first()["name"] == "Knot Works"
    assert float(wh.lookup("rate", "currency", "USD").first()["eur_rate"]) == 0.97
    row = ("x-1", "300100202", "Knot Works", "Reef Supplies", Decimal("12.75"), "USD",
           dt.datetime(2024, 5, 6, tzinfo=UTC), "sepa", dt.date(2024, 5, 1))
    write_table(spark.createDataFrame([row], schemas.TRANSACTION_TABLE), wh.path("transaction"), "append",
                partition_by=["rail", "month"])
    found = wh.lookup("transaction", "trade_id", "300100202").first()
    assert (found["payer"], found["receiver"], found["rail"]) == ("Knot Works", "Reef Supplies", "sepa")
