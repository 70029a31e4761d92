"""Small feed folders built by tests. All names, accounts and amounts are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerline import schemas

UTC = dt.timezone.utc


def write_feeds(spark: SparkSession, companies=(), rates=(), sepa=(), swift=(), pages=()) -> str:
    """Write the given rows as the five feed tables of a new folder."""
    folder = tempfile.mkdtemp(prefix="ledgerline-feeds-")
    tables = {"company_feed": (companies, schemas.COMPANY_FEED), "rate_feed": (rates, schemas.RATE_FEED),
              "sepa_feed": (sepa, schemas.SEPA_FEED), "swift_feed": (swift, schemas.SWIFT_FEED),
              "feed_pages": (pages, schemas.FEED_PAGES)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def landed(ts: str) -> dt.datetime:
    """A landing time one hour after a payment time text (UTC)."""
    base = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    return base + dt.timedelta(hours=1)


# The hand-worked case: three companies, three rates, nine payments that tell
# the duplicate policies apart.
GOLDEN_COMPANIES = [(1, "Alpha", "1 Main St", "['NL01A', 'DE01A']"),
                    (2, "Beta", "2 Main St", "['FR02B']"),
                    (3, "Gamma", "3 Main St", "['BE03C']")]
GOLDEN_RATES = [("EUR", d(1.25), d(1)), ("USD", d(1), d(0.8)), ("GBP", d(1.5625), d(1.25))]
GOLDEN_SEPA = [
    ("t1", "NL01A", "FR02B", d(100), "EUR", "2021-01-05T10:00:00.000000Z"),
    ("t1", "NL01A", "FR02B", d(100), "EUR", "2021-01-05T10:00:00.000000Z"),
    ("t2", "NL01A", "FR02B", d(100), "EUR", "2021-01-20T10:00:00.000000Z"),
    ("t2", "FR02B", "DE01A", d(40), "EUR", "2021-01-31T23:59:59.999999Z"),
    ("t3", "DE01A", "DE01A", d(10), "EUR", "2021-02-01T00:00:00.000000Z"),
]
GOLDEN_SWIFT = [
    ("t4", "US09X", "NL01A", d(50), "USD", "2021-01-10T10:00:00.000000Z"),
    ("t5", "FR02B", "GB08Y", d(20), "GBP", "2021-02-10T10:00:00.000000Z"),
    ("t6", "NL01A", "CH07Z", d(70), None, "2021-02-11T10:00:00.000000Z"),
    ("t7", "NL01A", "CH07Z", d(30), "XXX", "2021-02-12T10:00:00.000000Z"),
]


def golden_folder(spark: SparkSession) -> str:
    def rows(items):
        return [(*r, landed(r[5])) for r in items]
    return write_feeds(spark, GOLDEN_COMPANIES, GOLDEN_RATES, rows(GOLDEN_SEPA), rows(GOLDEN_SWIFT))
