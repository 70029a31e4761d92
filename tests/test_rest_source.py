"""The paged REST source reads each row once whatever the slicing, the page
size or the cursor semantics. All records are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.sources import rest

UTC = dt.timezone.utc


def made_up_payments(n: int = 400) -> list[dict]:
    rng = random.Random(7)
    base = dt.datetime(2023, 3, 1, tzinfo=UTC)
    out = []
    for k in range(n):
        # Many rows share an instant (midnight batches), some sit on the
        # first and last microsecond of the month.
        choice = rng.random()
        if choice < 0.3:
            at = base + dt.timedelta(days=rng.randrange(31))
        elif choice < 0.35:
            at = base
        elif choice < 0.4:
            at = dt.datetime(2023, 3, 31, 23, 59, 59, 999999, tzinfo=UTC)
        else:
            at = base + dt.timedelta(seconds=rng.randrange(31 * 86400))
        out.append({"id": f"{k % 50:09d}", "payer": f"NL{k % 13:02d}TEST", "receiver": f"DE{k % 7:02d}TEST",
                    "amount": round(rng.uniform(1, 999), 2), "currency": "EUR",
                    "timestamp": at.strftime("%Y-%m-%dT%H:%M:%S.%fZ")})
    out += [{"id": "999", "payer": "X", "receiver": "Y", "amount": 1, "currency": "EUR",
             "timestamp": "2023-02-28T23:59:59.999999Z"},
            {"id": "998", "payer": "X", "receiver": "Y", "amount": 1, "currency": "EUR",
             "timestamp": "2023-04-01T00:00:00.000000Z"}]
    out.append(dict(out[0]))
    return out


@pytest.fixture(scope="module")
def api_folder():
    folder = tempfile.mkdtemp(prefix="ledgerline-api-")
    with open(f"{folder}/transactions__sepa.json", "w") as fh:
        json.dump(made_up_payments(), fh)
    with open(f"{folder}/exchange-rates.json", "w") as fh:
        json.dump([{"currency": "EUR", "usd_rate": 1.0853, "eur_rate": 1},
                   {"currency": "GBP", "usd_rate": "1.2619", "eur_rate": 1.1627}], fh)
    return folder


def read(spark, folder, mode, **options):
    rest.register(spark)
    reader = (spark.read.format(rest.SOURCE_NAME)
              .option("transport", "tests.rest_double:FileTransport")
              .option("transport_arg", f"{folder}|{mode}"))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def expected(folder):
    with open(f"{folder}/transactions__sepa.json") as fh:
        records = json.load(fh)
    lo, hi = dt.datetime(2023, 3, 1, tzinfo=UTC), dt.datetime(2023, 4, 1, tzinfo=UTC)
    return Counter((r["id"], r["timestamp"]) for r in records if lo <= rest.parse_instant(r["timestamp"]) < hi)


@pytest.mark.parametrize("mode", ["inclusive", "exclusive"])
@pytest.mark.parametrize("slices, limit", [(1, 7), (5, 3), (16, 50), (3, 1000)])
def test_each_row_once(spark, api_folder, mode, slices, limit):
    df = read(spark, api_folder, mode, feed="transactions/sepa", start="2023-03-01T00:00:00Z",
              end="2023-03-31T23:59:59.999999Z", slices=slices, limit=limit)
    got = Counter((r["id"], r["timestamp"]) for r in df.collect())
    assert got == expected(api_folder)
    assert df.columns == ["id", "payer", "receiver", "amount", "currency", "timestamp", "fetched_at"]


def test_snapshot_feed_and_types(spark, api_folder):
    rows = {r["currency"]: (float(r["usd_rate"]), float(r["eur_rate"]))
            for r in read(spark, api_folder, "exclusive", feed="exchange-rates").collect()}
    assert rows == {"EUR": (1.0853, 1.0), "GBP": (1.2619, 1.1627)}


def test_failed_request_fails_the_read(spark, api_folder):
    with pytest.raises(Exception):
        read(spark, api_folder, "exclusive", feed="companies").collect()


def test_tie_group_larger_than_page_grows_the_page():
    at = dt.datetime(2023, 3, 1, tzinfo=UTC)
    rows = [{"timestamp": "2023-03-01T00:00:00Z", "k": i} for i in range(10)]

    def fetch(after, limit):
        return [r for r in rows if rest.parse_instant(r["timestamp"]) > after][:limit]

    got = list(rest.page_range(fetch, at, at + dt.timedelta(days=1), limit=3))
    assert sorted(r["k"] for r in got) == list(range(10))


@settings(max_examples=200, deadline=None)
@given(offsets=st.lists(st.integers(min_value=-3, max_value=40), max_size=60),
       limit=st.integers(min_value=1, max_value=12), inclusive=st.booleans(),
       cut=st.tuples(st.integers(min_value=0, max_value=20), st.integers(min_value=0, max_value=40)))
def test_paging_reads_each_row_once(offsets, limit, inclusive, cut):
    base = dt.datetime(2023, 3, 1, tzinfo=UTC)
    rows = sorted(({"k": i, "at": base + dt.timedelta(seconds=o)} for i, o in enumerate(offsets)),
                  key=lambda r: r["at"])
    for before, r in zip([None, *rows], rows):
        # Every other record that follows one of its instant has lost its timestamp.
        lost = before and before["at"] == r["at"] and r["k"] % 2
        r["timestamp"] = None if lost else r["at"].strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    lo, hi = base + dt.timedelta(seconds=min(cut)), base + dt.timedelta(seconds=max(cut))

    def fetch(after, size):
        return [r for r in rows if (r["at"] >= after if inclusive else r["at"] > after)][:size]

    got = [r["k"] for r in rest.page_range(fetch, lo, hi, limit)]
    assert sorted(got) == sorted(r["k"] for r in rows if lo <= r["at"] < hi)


def test_time_filters_narrow_the_paged_range(spark, api_folder):
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        df = read(spark, api_folder, "exclusive", feed="transactions/sepa", start="2023-03-01T00:00:00Z",
                  end="2023-03-31T23:59:59.999999Z", slices=4, limit=9, pushdown="true")
        narrowed = df.where((df.timestamp >= "2023-03-10") & (df.timestamp < "2023-03-12"))
        got = Counter((r["id"], r["timestamp"]) for r in narrowed.collect())
    finally:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "false")
    want = Counter({k: v for k, v in expected(api_folder).items() if "2023-03-10" <= k[1] < "2023-03-12"})
    assert got == want and got


def test_http_transport_retries_busy_answers(monkeypatch):
    import io
    import urllib.error

    answers = [429, 503, 200]
    seen = []

    class Response(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(url, timeout):
        seen.append(url)
        code = answers.pop(0)
        if code != 200:
            raise urllib.error.HTTPError(url, code, "busy", {}, io.BytesIO(b'{"error": "busy"}'))
        return Response(b"[]")

    monkeypatch.setattr(rest.urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(rest.time, "sleep", lambda s: None)
    transport = rest.HttpTransport("https://api.invalid/", retries=4)
    assert transport.get("/transactions/sepa", {"limit": "2"}) == (200, "[]")
    assert len(seen) == 3 and seen[0] == "https://api.invalid/transactions/sepa?limit=2"
    answers[:] = [404]
    assert transport.get("/companies", {})[0] == 404
