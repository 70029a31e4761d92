"""A Spark data source that reads the feeds' REST API on the executors.

``spark.read.format("ledgerline.feed")`` with options:

* ``feed``: ``companies``, ``exchange-rates``, ``transactions/sepa`` or
  ``transactions/swift``;
* ``url``: the API's base URL (HTTP transport), or ``transport``: a
  ``module:Class`` taking ``transport_arg``, for other transports;
* for payment feeds: ``start`` and ``end`` (ISO instants, both included),
  ``slices`` (input partitions, default 8) and ``limit`` (page size, default
  5000);
* ``pushdown``: ``true`` to narrow the paged range with filters on
  ``timestamp`` (needs ``spark.sql.python.filterPushdown.enabled``).

Payment feeds are cut into time slices; each slice is one task that pages
through its range with a timestamp cursor. Whether the API's
``after-timestamp`` is inclusive or exclusive is not known, so each request
starts one microsecond before the cursor and rows before the cursor are
dropped. The last timestamp of a full page may continue on the next page, so
that group is never emitted from a full page: the next page starts at it.
When a whole page is one timestamp, the page size is doubled until the group
fits. Each row is therefore read exactly once, whatever the slices, page size
or cursor semantics. A row without a usable timestamp goes with the row before
it, so that later steps can report it. Rows come out in the landed-feed shape with ``fetched_at`` set to
the time of the request, ready for ``operators.normalize``.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from decimal import Decimal, InvalidOperation

from pyspark.sql.datasource import (
    DataSource, DataSourceReader, GreaterThan, GreaterThanOrEqual, InputPartition, LessThan,
    LessThanOrEqual,
)

from ledgerline import schemas

ONE_MICRO = dt.timedelta(microseconds=1)
SOURCE_NAME = "ledgerline.feed"

FEED_SCHEMAS = {
    "companies": schemas.COMPANY_FEED,
    "exchange-rates": schemas.RATE_FEED,
    "transactions/sepa": schemas.SEPA_FEED,
    "transactions/swift": schemas.SWIFT_FEED,
}


class FeedError(RuntimeError):
    """The API answered with something other than a JSON array."""


class HttpTransport:
    """GET requests with retries on 429 and 5xx answers."""

    def __init__(self, base_url: str, timeout: float = 30.0, retries: int = 4):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout
        self.retries = retries

    def get(self, path: str, params: dict[str, str]) -> tuple[int, str]:
        query = f"?{urllib.parse.urlencode(params)}" if params else ""
        url = f"{self.base_url}/{path.lstrip('/')}{query}"
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as response:
                    return response.status, response.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                if err.code not in (429, 500, 502, 503, 504) or attempt == self.retries:
                    return err.code, err.read().decode("utf-8", "replace")
            time.sleep(min(2 ** attempt, 30))
        raise FeedError(f"no answer from {url}")


def make_transport(options: dict[str, str]):
    if "transport" in options:
        module, _, cls = options["transport"].partition(":")
        return getattr(importlib.import_module(module), cls)(options.get("transport_arg", ""))
    return HttpTransport(options["url"])


def fetch_records(transport, path: str, params: dict[str, str]) -> list:
    status, body = transport.get(path, params)
    if status != 200:
        raise FeedError(f"{path} {params}: status {status}")
    try:
        records = json.loads(body, parse_float=Decimal)
    except ValueError as err:
        raise FeedError(f"{path} {params}: body is not JSON") from err
    if not isinstance(records, list):
        raise FeedError(f"{path} {params}: body is not a JSON array")
    return records


def parse_instant(text) -> dt.datetime | None:
    """A record's timestamp text as an aware UTC datetime, None if unusable."""
    if not isinstance(text, str) or "T" not in text:
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc) if value.tzinfo else None


def cursor_text(instant: dt.datetime) -> str:
    return instant.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def page_range(fetch: Callable[[dt.datetime, int], list], lo: dt.datetime, hi: dt.datetime,
               limit: int) -> Iterator[dict]:
    """Records with a time in [lo, hi), each exactly once.

    ``fetch(after, limit)`` returns up to ``limit`` records after ``after``
    in ascending time (inclusive or exclusive of ``after``). A record without
    a usable timestamp has the time of the one before it; at the head of an
    answer it belongs to an earlier range."""
    cursor = lo
    while cursor < hi:
        page = fetch(cursor - ONE_MICRO, limit)
        timed, at = [], None
        for r in page:
            at = parse_instant(r.get("timestamp") if isinstance(r, dict) else None) or at
            timed.append((at, r))
        if len(page) < limit:
            yield from (r for t, r in timed if t is not None and cursor <= t < hi)
            return
        last = max((t for t, _ in timed if t is not None), default=None)
        if last is None or last <= cursor:
            limit *= 2
            continue
        stop = min(last, hi)
        yield from (r for t, r in timed if t is not None and cursor <= t < stop)
        cursor = last


def _text(value):
    return value if isinstance(value, str) else None


def _decimal(value, places: int):
    if isinstance(value, bool) or value is None:
        return None
    try:
        number = Decimal(value.strip()) if isinstance(value, str) else Decimal(str(value))
    except (InvalidOperation, ValueError):
        return None
    return number.quantize(Decimal(1).scaleb(-places)) if number.is_finite() else None


def _whole(value):
    number = _decimal(value, 9) if not isinstance(value, str) else None
    return int(number) if number is not None and number == number.to_integral_value() else None


def to_row(feed: str, record, fetched_at: dt.datetime) -> tuple:
    """A record in the landed-feed shape; values of the wrong kind are null."""
    r = record if isinstance(record, dict) else {}
    if feed == "companies":
        return (_whole(r.get("id")), _text(r.get("name")), _text(r.get("address")), _text(r.get("ibans")))
    if feed == "exchange-rates":
        return (_text(r.get("currency")), _decimal(r.get("usd_rate"), 8), _decimal(r.get("eur_rate"), 8))
    payer, receiver = ("payer", "receiver") if feed == "transactions/sepa" else ("sender", "beneficiary")
    return (_text(r.get("id")), _text(r.get(payer)), _text(r.get(receiver)), _decimal(r.get("amount"), 4),
            _text(r.get("currency")), _text(r.get("timestamp")), fetched_at)


def _text_bound(value) -> dt.datetime | None:
    """A bound on timestamp text as an instant: the text's date, or None."""
    if not isinstance(value, str) or len(value) < 10:
        return None
    try:
        return dt.datetime.fromisoformat(value[:10]).replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


class FeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)
        self.feed = self.options["feed"]
        self.start = parse_instant(self.options["start"]) if "start" in self.options else None
        self.end = parse_instant(self.options["end"]) if "end" in self.options else None

    def partitions(self) -> list[InputPartition]:
        if not self.feed.startswith("transactions/"):
            return [InputPartition(None)]
        start = self.start
        end = self.end + ONE_MICRO
        if end <= start:
            return [InputPartition((start.isoformat(), start.isoformat()))]
        slices = int(self.options.get("slices", 8))
        step = (end - start) / slices
        bounds = [start + step * i for i in range(slices)] + [end]
        return [InputPartition((bounds[i].isoformat(), bounds[i + 1].isoformat())) for i in range(slices)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        transport = make_transport(self.options)
        fetched_at = dt.datetime.now(dt.timezone.utc)
        if partition.value is None:
            for record in fetch_records(transport, f"/{self.feed}", {}):
                yield to_row(self.feed, record, fetched_at)
            return
        lo, hi = (dt.datetime.fromisoformat(v) for v in partition.value)

        def fetch(after: dt.datetime, limit: int) -> list:
            nonlocal fetched_at
            fetched_at = dt.datetime.now(dt.timezone.utc)
            return fetch_records(transport, f"/{self.feed}",
                                 {"limit": str(limit), "after-timestamp": cursor_text(after)})

        limit = int(self.options.get("limit", 5000))
        for record in page_range(fetch, lo, hi, limit):
            yield to_row(self.feed, record, fetched_at)


class FilteringFeedReader(FeedReader):
    """A feed reader that also narrows its range with pushed-down filters.
    Spark only accepts it when ``spark.sql.python.filterPushdown.enabled``
    is true; choose it with ``option("pushdown", "true")``."""

    def pushFilters(self, filters):
        """Narrow the paged range with bounds on the ``timestamp`` text.

        Text carries a local date at most a day away from its UTC instant, so
        a text bound narrows the range to a superset with a day of slack.
        Every filter is still returned, so Spark applies it exactly."""
        for f in filters:
            ranged = isinstance(f, (GreaterThan, GreaterThanOrEqual, LessThan, LessThanOrEqual))
            if not (ranged and self.feed.startswith("transactions/") and f.attribute == ("timestamp",)):
                yield f
                continue
            bound = _text_bound(f.value)
            if bound is not None and isinstance(f, (GreaterThan, GreaterThanOrEqual)) and self.start:
                self.start = max(self.start, bound - dt.timedelta(days=1))
            elif bound is not None and isinstance(f, (LessThan, LessThanOrEqual)) and self.end:
                self.end = min(self.end, bound + dt.timedelta(days=2))
            yield f


class FeedSource(DataSource):
    """``spark.read.format("ledgerline.feed")``: one feed of the REST API."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        return FEED_SCHEMAS[self.options["feed"]]

    def reader(self, schema) -> FeedReader:
        if self.options.get("pushdown", "false").lower() == "true":
            return FilteringFeedReader(self.options)
        return FeedReader(self.options)


def register(spark) -> None:
    """Make the source available to ``spark.read.format``."""
    spark.dataSource.register(FeedSource)
