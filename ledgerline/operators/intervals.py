"""Time-range reads, keyset paging and point lookups on payments."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timestamps import text_window
from ledgerline.operators.normalize import normalize_rail

PAGE_ORDER = ["timestamp", "trade_id", "payer", "receiver", "amount", "currency", "fetched_at"]


# Days after a cursor that are searched for a full page, one after the other, before all later time is.
PAGE_DAYS = (1, 32, 366)


def prune_feed(feed: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Keep raw feed rows whose timestamp text can fall in [start, end]; None leaves that end open.

    A string range on the raw text is a superset of the exact range (see
    ``text_window``) that Parquet pushes down to skip row groups; the exact
    test on the parsed instant follows in ``interval_scan``.
    """
    lo, hi = text_window(start or end, end or start)
    if start:
        feed = feed.where(F.col("timestamp") >= lo)
    return feed.where(F.col("timestamp") < hi) if end else feed


def interval_scan(feed: DataFrame, rail: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Normalised rows of one rail whose instant lies in [start, end], both
    ends included; copies stay copies. Any cut of the range into slices
    gives the same rows, since each row is tested on its own instant."""
    rows = normalize_rail(prune_feed(feed, start, end), rail)
    return rows.where(F.col("timestamp").between(F.lit(start), F.lit(end)))


def time_slices(start: dt.datetime, end: dt.datetime, slices: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """[start, end] cut into ``slices`` closed ranges that share no instant."""
    step = (end - start) / slices
    one = dt.timedelta(microseconds=1)
    bounds = [start + step * i for i in range(slices)] + [end + one]
    return [(bounds[i], bounds[i + 1] - one) for i in range(slices)]


def keyset_page(normalized: DataFrame, rail: str, cursor: dt.datetime, limit: int) -> DataFrame:
    """The first ``limit`` rows of a rail strictly after ``cursor`` in a total
    order (timestamp, then every other column, nulls first), numbered from 1.

    ``orderBy().limit()`` runs as a per-partition top-k, so only ``limit``
    rows per task are shuffled."""
    order = [F.col(c).asc_nulls_first() for c in PAGE_ORDER]
    page = (normalized.where((F.col("rail") == rail) & (F.col("timestamp") > F.lit(cursor)))
            .orderBy(*order).limit(limit))
    return page.withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def near_page(rows_until: Callable[[dt.datetime | None], DataFrame], cursor: dt.datetime, limit: int) -> DataFrame:
    """Rows behind the cursor that hold its next page, from as short a time as has enough of them.

    ``rows_until(end)`` gives the rows between the cursor and ``end``, pruned by
    file statistics; the last resort is all later rows (None). So a page in the
    middle of a long history reads little more than itself."""
    for days in PAGE_DAYS:
        rows = rows_until(cursor + dt.timedelta(days=days))
        if rows.limit(limit).count() >= limit:
            return rows
    return rows_until(None)


def trade_id_lookup(normalized: DataFrame, trade_id: str | None = None) -> DataFrame:
    """Rows on either rail with the given trade id; by default the smallest
    trade id. The default is one value found by an aggregate first, so the
    lookup itself is a filter that Parquet pushes down."""
    if trade_id is None:
        trade_id = normalized.agg(F.min("trade_id")).first()[0]
        if trade_id is None:
            return normalized.limit(0)
    return normalized.where(F.col("trade_id") == trade_id)
