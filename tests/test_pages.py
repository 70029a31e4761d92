"""Landed pages: Spark against a brute-force reading with Python's json."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import subprocess
import sys
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.records import inferred_records, split_pages
from ledgerline.sources.feeds import Feeds
from tests.feeds import write_feeds

UTC = dt.timezone.utc
SHAPE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")


def pages_of(folder):
    return duckdb.sql(f"SELECT page_id, feed, status, body FROM '{folder}/feed_pages.parquet'").fetchall()


def readable(body):
    try:
        value = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def _plain(value):
    """Numbers as normalised decimal text, containers recursively."""
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return value
    if isinstance(value, (int, float, Decimal)):
        return {"$number": str(Decimal(str(value)).normalize())}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return {k: _plain(v) for k, v in value.items()}


def canonical_value(value):
    """JSON text in which equal numbers (857 and 857.0) read the same."""
    return json.dumps(_plain(value), sort_keys=True)


def brute_records(folder):
    out = Counter()
    for page_id, feed, status, body in pages_of(folder):
        items = readable(body) if status == 200 else None
        for pos, item in enumerate(items or []):
            out[(page_id, feed, pos, canonical_value(item))] += 1
    return out


def canonical(text):
    return canonical_value(json.loads(text, parse_float=Decimal))


def usable(text):
    if not isinstance(text, str) or not SHAPE.match(text):
        return False
    try:
        dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


def is_number(v):
    return isinstance(v, (int, Decimal)) and not isinstance(v, bool)


def numeric_text(v):
    try:
        Decimal(v.strip())
        return v.strip().lower() not in ("nan", "inf", "-inf", "infinity", "-infinity")
    except Exception:
        return False


def brute_errors(feed, item):
    contracts = {
        "companies": [("id", "whole", False), ("name", "text", False), ("address", "text", False),
                      ("ibans", "text", False)],
        "exchange-rates": [("currency", "text", False), ("usd_rate", "number", False),
                           ("eur_rate", "number", False)],
        "transactions/sepa": [("id", "text", False), ("payer", "text", False), ("receiver", "text", False),
                              ("amount", "number", False), ("currency", "text", True),
                              ("timestamp", "instant", False)],
        "transactions/swift": [("id", "text", False), ("sender", "text", False),
                               ("beneficiary", "text", False), ("amount", "number", False),
                               ("currency", "text", True), ("timestamp", "instant", False)],
    }
    if not isinstance(item, dict):
        return ["record:type"]
    errors = []
    for name, kind, nullable in contracts[feed]:
        if name not in item:
            errors.append(f"{name}:missing")
            continue
        v = item[name]
        if v is None:
            if not nullable:
                errors.append(f"{name}:null")
            continue
        ok = {"text": isinstance(v, str),
              "number": is_number(v) or (isinstance(v, str) and numeric_text(v)),
              "whole": (is_number(v) and Decimal(v) == int(v)) or
                       (isinstance(v, str) and numeric_text(v) and Decimal(v) == int(Decimal(v))),
              "instant": usable(v)}[kind]
        if not ok:
            errors.append(f"{name}:type")
    return sorted(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_json_feed_scan(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = Counter((r["page_id"], r["feed"], r["pos"], canonical(r["record"]))
                  for r in jobs.json_feed_scan(spark, folder).collect())
    assert got == brute_records(folder)
    failed = {r["page_id"] for r in jobs.failed_pages(spark, folder).collect()}
    assert failed == {p for p, _, status, body in pages_of(folder) if status != 200 or readable(body) is None}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_validate_records(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = {}
    for page_id, feed, status, body in pages_of(folder):
        for pos, item in enumerate((readable(body) if status == 200 else None) or []):
            errors = brute_errors(feed, item)
            if errors:
                want[(page_id, pos)] = errors
    got = {(r["page_id"], r["pos"]): r["errors"] for r in jobs.validate_records(spark, folder).collect()}
    assert got == want


def test_rate_scan(spark, data_root):
    folder = f"{data_root}/sf0.1"
    want = {}
    for page_id, feed, status, body in pages_of(folder):
        if feed != "exchange-rates":
            continue
        for pos, item in enumerate((readable(body) if status == 200 else None) or []):
            def num(v):
                if is_number(v):
                    return Decimal(v).quantize(Decimal("0.00000001"))
                if isinstance(v, str) and numeric_text(v):
                    return Decimal(v.strip()).quantize(Decimal("0.00000001"))
                return None
            obj = item if isinstance(item, dict) else {}
            cur = obj.get("currency")
            want[(page_id, pos)] = (cur if isinstance(cur, str) else None, num(obj.get("usd_rate")),
                                    num(obj.get("eur_rate")))
    got = {(r["page_id"], r["pos"]): (r["currency"], r["usd_rate"], r["eur_rate"])
           for r in jobs.rate_scan(spark, folder).collect()}
    assert got == want and got


def test_company_scan_odd_records(spark):
    # Made-up pages: a fractional id, text where text is due, a number where
    # text is due, a missing key, a repeated record and a broken body.
    body = json.dumps([
        {"id": 7, "name": "Acme", "address": "1 Road", "ibans": "['NL01X', 'DE02Y']"},
        {"id": 7, "name": "Acme", "address": "1 Road", "ibans": "['NL01X', 'DE02Y']"},
        {"id": 1.5, "name": "Half", "address": "2 Road", "ibans": "BE03Z"},
        {"id": 8, "name": 12, "address": "3 Road", "ibans": "[\"FR04W\"]", "channel": "x"},
        {"id": 9, "address": "4 Road", "ibans": "[]"},
    ])
    at = dt.datetime(2023, 1, 1, tzinfo=UTC)
    pages = [(1, "companies", "/companies", 200, at, body),
             (2, "companies", "/companies", 200, at, body[:40]),
             (3, "companies", "/companies", 500, at, '{"error": "boom"}')]
    folder = write_feeds(spark, pages=pages)
    got = sorted(tuple(r) for r in jobs.company_scan(spark, folder).collect())
    assert got == [("BE03Z", None, "Half", "2 Road", "BE"), ("DE02Y", 7, "Acme", "1 Road", "DE"),
                   ("FR04W", 8, None, "3 Road", "FR"), ("NL01X", 7, "Acme", "1 Road", "NL")]
    assert {r["page_id"]: r["reason"] for r in jobs.failed_pages(spark, folder).collect()} == \
        {2: "body", 3: "status"}


def test_inferred_scan_has_record_columns(spark, data_root):
    df = jobs.json_inferred_scan(spark, f"{data_root}/sf0.01", feed="transactions/sepa")
    assert {"page_id", "pos", "id", "payer", "receiver", "amount", "timestamp"} <= set(df.columns)
    assert df.count() == sum(1 for k in brute_records(f"{data_root}/sf0.01") if k[1] == "transactions/sepa")


def test_inferred_scan_covers_every_feed(spark, data_root):
    df = jobs.json_inferred_scan(spark, f"{data_root}/sf0.01")
    assert {"feed", "eur_rate", "payer", "beneficiary"} <= set(df.columns)
    assert dict(df.dtypes)["id"] == "string"
    assert df.where("id IS NOT NULL OR currency IS NOT NULL").count() > 0
    assert df.count() == len(brute_records(f"{data_root}/sf0.01"))


def python_account_list(text):
    """An independent reading of account-list text."""
    if text is None:
        return []
    t = text.strip(" ")
    if len(t) >= 2 and ((t[0] == "[" and t[-1] == "]") or (t[0] == "(" and t[-1] == ")")):
        items = []
        for raw in t[1:-1].split(","):
            item = raw.strip(" ")
            if item[:1] in ("'", '"'):
                item = item[1:]
            if item[-1:] in ("'", '"'):
                item = item[:-1]
            if item:
                items.append(item)
        return items
    return [t] if t else []


def test_company_scan_matches_python_reading(spark, data_root):
    folder = f"{data_root}/sf0.1"
    want = set()
    for page_id, feed, status, body in pages_of(folder):
        if feed != "companies" or status != 200 or readable(body) is None:
            continue
        for item in readable(body):
            r = item if isinstance(item, dict) else {}
            cid = r.get("id")
            cid = int(cid) if is_number(cid) and Decimal(cid) == int(cid) else None
            texts = [r.get(k) if isinstance(r.get(k), str) else None for k in ("name", "address", "ibans")]
            for iban in python_account_list(texts[2]):
                want.add((iban, cid, texts[0], texts[1], iban[:2]))
    got = [tuple(r) for r in jobs.company_scan(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_account_list_styles(spark):
    import random
    from ledgerline.functions import parse_account_list
    rng = random.Random(11)
    texts = [None, "", "[]", "()", "  []  "]
    for _ in range(300):
        items = [f"{rng.choice(['NL', 'DE', 'fr', 'BE'])}{rng.randrange(10**6):06d}" for _ in range(rng.randrange(1, 5))]
        quote = rng.choice(["'", '"'])
        open_, close = rng.choice([("[", "]"), ("(", ")")])
        sep = rng.choice([",", ", ", " , "])
        body = sep.join(f"{quote}{i}{quote}" for i in items) + rng.choice(["", ","])
        pad = " " * rng.randrange(3)
        texts.append(f"{pad}{open_}{body}{close}{pad}")
        texts.append(f"{pad}{items[0]}{pad}")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["a"] for r in df.select(parse_account_list("t").alias("a")).collect()]
    assert got == [python_account_list(t) for t in texts]


def _pages(spark, *bodies):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return write_feeds(spark, pages=[(i, "companies", "/companies", 200, at, body) for i, body in enumerate(bodies)])


def test_only_whole_arrays_are_readable(spark):
    folder = _pages(spark, '[{"id":1}] trailing', "[1],[2]", '{"id":1}', "", "null", '[{"id":2,"id":3}, 4]')
    records = {(r["page_id"], r["pos"], r["record"]) for r in jobs.json_feed_scan(spark, folder).collect()}
    assert records == {(5, 0, '{"id":3}'), (5, 1, "4")}
    assert {r["page_id"] for r in jobs.failed_pages(spark, folder).collect()} == {0, 1, 2, 3, 4}


LONG_RESPONSE = """
from pyspark.sql import SparkSession, functions as F
from ledgerline.operators.records import split_pages
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
record = F.concat(F.lit('{"id":'), "id", F.lit(',"name":"' + "x" * 1000 + '"}'))
body = F.concat(F.lit("["), F.array_join(F.array_repeat(record, 137_000), ","), F.lit("]"))
page = spark.range(1).select(F.col("id").alias("page_id"), F.lit("companies").alias("feed"), F.lit(200).alias("status"),
                             F.current_timestamp().alias("fetched_at"), body.alias("body"))
records, failed = split_pages(page)
print("records", records.count(), "failed", failed.count())
"""


def test_very_long_response_keeps_its_records():
    """140 MB in one body, more than a single Variant may hold; in a process with the memory for it."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--driver-memory 6g pyspark-shell",
                        "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    for name in ("PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET"):
        env.pop(name, None)
    done = subprocess.run([sys.executable, "-c", LONG_RESPONSE], env=env, capture_output=True, text=True, timeout=300)
    assert "records 137000 failed 0" in done.stdout, done.stderr[-2000:]


def test_inferred_columns_survive_a_stray_element(spark):
    records, _ = split_pages(Feeds(spark, _pages(spark, '[{"id":1,"name":"a"}, 7]')).pages)
    assert {"id", "name"} <= set(inferred_records(records, "companies").columns)
