"""Named jobs: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the landed feed tables (see ``sources.feeds``). Jobs that
store tables or run streams write below the session's shared checkpoint
folder (``spark.checkpoint.dir``), in a fresh sub-folder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import session
from ledgerline.functions.timestamps import month_range, next_month, parse_instant
from ledgerline.operators import dedup, intervals, normalize, pricing, quality
from ledgerline.operators import records as records_ops
from ledgerline.operators.keys import with_surrogate_key
from ledgerline.plans import accounts, balances, companies, countries, monitoring, rates
from ledgerline.sources.feeds import Feeds
from ledgerline.streaming import jobs as streams
from ledgerline.warehouse import pipeline, views
from ledgerline.warehouse.snapshot import BalanceSnapshot
from ledgerline.warehouse.store import Warehouse

DEFAULT_MONTH = "2023-03"
DEFAULT_RANGE = ("2023-03-01T00:00:00Z", "2023-03-31T23:59:59.999999Z")


class Inputs:
    """The derived inputs most jobs share, built lazily from one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        session.ensure_utc(spark)
        self.spark = spark
        self.feeds = Feeds(spark, folder)

    @property
    def normalized(self) -> DataFrame:
        return normalize.normalized_transactions(self.feeds.sepa, self.feeds.swift)

    @property
    def rates(self) -> DataFrame:
        return normalize.rate_table(self.feeds.rates)

    @property
    def accounts(self) -> DataFrame:
        return normalize.company_accounts(self.feeds.companies)

    @property
    def companies(self) -> DataFrame:
        return normalize.company_table(self.accounts)


# Normalisation and the three classic reports

def normalized_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).normalized


def transaction_enriched(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return pricing.transaction_enriched(i.normalized, i.rates)


def company_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).accounts


def dedup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_transactions(Inputs(spark, folder).normalized)


def account_balance(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return balances.account_balance(i.normalized, i.rates, i.companies, dedup="legs")


def account_balance_by_transaction(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return balances.account_balance(i.normalized, i.rates, i.companies, dedup="transactions")


def account_balance_all_legs(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return balances.account_balance(i.normalized, i.rates, i.companies, dedup="none")


def balance_policy_diff(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return balances.balance_policy_diff(i.normalized, i.rates, i.companies)


def balance_as_of(spark: SparkSession, folder: str, instant: str = "2023-07-01T00:00:00Z") -> DataFrame:
    i, until = Inputs(spark, folder), parse_instant(instant)
    payments = normalize.normalized_transactions(*[intervals.prune_feed(feed, None, until) for feed in (i.feeds.sepa, i.feeds.swift)])
    return balances.balance_as_of(payments, i.rates, i.companies, until)


def month_end_balances(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return balances.month_end_balances(i.normalized, i.rates, i.companies)


def account_statement(spark: SparkSession, folder: str, account: str = "NL47QXBK0000000000") -> DataFrame:
    i = Inputs(spark, folder)
    return balances.account_statement(i.normalized, i.rates, account)


def interacted_countries(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return countries.interacted_countries(i.normalized, i.rates)


# Pricing

def unpriced_transactions(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return pricing.unpriced_transactions(i.normalized, i.rates)


def convert_to_usd(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return pricing.convert_to_usd(i.normalized, i.rates)


def unpriced_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return monitoring.unpriced_by_currency(i.normalized, i.rates)


# Company reports

def company_balance(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return companies.company_balance(i.normalized, i.rates, i.companies)


def company_countries(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return countries.company_countries(i.normalized, i.companies)


def first_interaction_month(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return countries.first_interaction_month(i.normalized, i.companies)


def internal_transfers(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return companies.internal_transfers(i.normalized, i.companies)


def top_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return companies.top_counterparties(i.normalized, i.rates, i.companies)


def company_currency_exposure(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return companies.company_currency_exposure(i.normalized, i.rates, i.companies)


def monthly_company_flows(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return companies.monthly_company_flows(i.normalized, i.rates, i.companies)


def cross_border_share(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return companies.cross_border_share(i.normalized, i.rates, i.companies)


def company_group_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Balance per group of companies that share accounts, those accounts included."""
    i = Inputs(spark, folder)
    return companies.company_group_balance(i.normalized, i.rates, i.accounts)


def company_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each company's master data, from all landed company pages."""
    records, _ = records_ops.split_pages(Inputs(spark, folder).feeds.pages)
    return companies.company_history(records_ops.company_records(records, "page_id", "pos", "fetched_at"), ["page_id", "pos"])


def company_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """As ``company_history``, from the dated company snapshots."""
    return companies.company_history(Inputs(spark, folder).feeds.company_snapshots, ["name", "address", "ibans"])


# Account reports

def account_turnover(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return accounts.account_turnover(i.normalized, i.rates)


def top_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.top_accounts(Inputs(spark, folder).normalized)


def account_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.account_activity_span(Inputs(spark, folder).normalized)


def non_client_accounts(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return accounts.non_client_accounts(i.normalized, i.rates, i.companies)


def dormant_client_accounts(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    i = Inputs(spark, folder)
    return accounts.dormant_client_accounts(i.normalized, i.companies, days)


def new_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return accounts.new_counterparties(i.normalized, i.companies)


def idle_client_accounts(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return accounts.idle_client_accounts(i.normalized, i.companies)


def country_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return countries.country_pair_flows(i.normalized, i.rates)


# Monitoring and duplicates

def large_payments(spark: SparkSession, folder: str, threshold: float = 1_000_000) -> DataFrame:
    i = Inputs(spark, folder)
    return monitoring.large_payments(i.normalized, i.rates, threshold)


def unusual_payments(spark: SparkSession, folder: str, factor: int = 10, days: int = 90, least: int = 10) -> DataFrame:
    """Payments far above what their payer paid on average in the days before."""
    i = Inputs(spark, folder)
    return monitoring.unusual_payments(i.normalized, i.rates, factor, days, least)


def duplicate_payments(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.duplicate_payments(Inputs(spark, folder).normalized)


def reused_trade_ids(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.reused_trade_ids(dedup.dedup_transactions(Inputs(spark, folder).normalized))


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.load_row_counts(Inputs(spark, folder).normalized)


def months_to_reload(spark: SparkSession, folder: str, lag_days: float = 1.0) -> DataFrame:
    return monitoring.months_to_reload(Inputs(spark, folder).normalized, dt.timedelta(days=lag_days))


def approx_distinct_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return monitoring.approx_distinct_counterparties(i.normalized, i.companies)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return monitoring.approx_amount_quantiles(i.normalized, i.rates)


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.heavy_hitters(Inputs(spark, folder).normalized)


# Quality

def payment_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    session.ensure_utc(spark)
    return quality.payment_quarantine(f.sepa, f.swift)


def sepa_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return quality.sepa_rule_violations(i.feeds.sepa, i.companies)


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return quality.key_violations(i.accounts, i.feeds.rates)


def rate_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rate_consistency(Inputs(spark, folder).rates)


# Keys, ranges and lookups

def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    session.ensure_utc(spark)
    return with_surrogate_key(normalize.normalized_transactions(f.sepa, f.swift))


def _interval(spark: SparkSession, folder: str, rail: str, start: str, end: str) -> DataFrame:
    i = Inputs(spark, folder)
    feed = i.feeds.sepa if rail == "sepa" else i.feeds.swift
    return intervals.interval_scan(feed, rail, parse_instant(start), parse_instant(end))


def sepa_interval_scan(spark: SparkSession, folder: str, start: str = DEFAULT_RANGE[0],
                       end: str = DEFAULT_RANGE[1]) -> DataFrame:
    return _interval(spark, folder, "sepa", start, end)


def swift_interval_scan(spark: SparkSession, folder: str, start: str = DEFAULT_RANGE[0],
                        end: str = DEFAULT_RANGE[1]) -> DataFrame:
    return _interval(spark, folder, "swift", start, end)


def keyset_page(spark: SparkSession, folder: str, rail: str = "sepa",
                cursor: str = "2023-03-15T00:00:00Z", limit: int = 5000) -> DataFrame:
    i = Inputs(spark, folder)
    feed, after = i.feeds.sepa if rail == "sepa" else i.feeds.swift, parse_instant(cursor)

    def until(end: dt.datetime | None) -> DataFrame:
        rows = normalize.normalize_rail(intervals.prune_feed(feed, after, end), rail).where(F.col("timestamp") > F.lit(after))
        return rows.where(F.col("timestamp") <= F.lit(end)) if end else rows

    return intervals.keyset_page(intervals.near_page(until, after, limit), rail, after, limit)


def trade_id_lookup(spark: SparkSession, folder: str, trade_id: str | None = None) -> DataFrame:
    return intervals.trade_id_lookup(Inputs(spark, folder).normalized, trade_id)


# Landed pages

def json_feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    records, _ = records_ops.split_pages(Feeds(spark, folder).pages)
    return records_ops.record_text(records)


def failed_pages(spark: SparkSession, folder: str) -> DataFrame:
    _, failed = records_ops.split_pages(Feeds(spark, folder).pages)
    return failed


def company_scan(spark: SparkSession, folder: str) -> DataFrame:
    records, _ = records_ops.split_pages(Feeds(spark, folder).pages)
    return normalize.company_accounts(records_ops.company_records(records))


def rate_scan(spark: SparkSession, folder: str) -> DataFrame:
    records, _ = records_ops.split_pages(Feeds(spark, folder).pages)
    return records_ops.rate_records(records)


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    records, _ = records_ops.split_pages(Feeds(spark, folder).pages)
    return records_ops.validate_records(records)


def json_inferred_scan(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    records, _ = records_ops.split_pages(Feeds(spark, folder).pages)
    return records_ops.inferred_records(records, feed)


# Dated rate snapshots

def _snapshot_pair(i: Inputs, old: str | None, new: str | None) -> DataFrame:
    return rates.snapshot_pair(i.feeds.rate_snapshots, old and parse_instant(old), new and parse_instant(new))


def own_day_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment in EUR at the rate of its own day."""
    i = Inputs(spark, folder)
    return rates.own_day_valuation(i.normalized, i.feeds.rate_snapshots)


def rate_snapshot_changes(spark: SparkSession, folder: str, old: str | None = None,
                          new: str | None = None) -> DataFrame:
    """Currencies whose rates differ between two snapshots, by default the latest two."""
    return rates.snapshot_changes(_snapshot_pair(Inputs(spark, folder), old, new))


def balance_revaluation(spark: SparkSession, folder: str, old: str | None = None,
                        new: str | None = None) -> DataFrame:
    """Client accounts whose balance moves when one snapshot replaces another."""
    i = Inputs(spark, folder)
    return rates.balance_revaluation(i.normalized, _snapshot_pair(i, old, new), i.companies)


# Stored tables. Each run works in a fresh warehouse folder below the
# session's checkpoint folder, so reruns are independent and repeatable.

def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    session.ensure_utc(spark)
    wh = Warehouse(spark, session.fresh_folder(spark, name))
    wh.bootstrap()
    return wh


def _rails(feeds: Feeds) -> dict[str, DataFrame]:
    return {"sepa": feeds.sepa, "swift": feeds.swift}


def refresh_companies(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "refresh-companies")
    wh.refresh_companies(Feeds(spark, folder).companies)
    return wh.company()


def refresh_rates(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "refresh-rates")
    wh.refresh_rates(Feeds(spark, folder).rates)
    return wh.rate()


def _load_month(spark: SparkSession, folder: str, rail: str, month: str) -> DataFrame:
    wh = _warehouse(spark, f"load-{rail}")
    feeds = Feeds(spark, folder)
    wh.load_month(_rails(feeds)[rail], rail, month)
    return wh.partition(rail, month)


def load_sepa_month(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _load_month(spark, folder, "sepa", month)


def load_swift_month(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return _load_month(spark, folder, "swift", month)


def monthly_load(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The monthly run: bootstrap, refresh both snapshots, load both rails
    for ``month``; returns rows read, written and quarantined per feed."""
    wh = _warehouse(spark, "monthly-load")
    feeds = Feeds(spark, folder)
    wh.refresh_companies(feeds.companies)
    wh.refresh_rates(feeds.rates)
    wh.load_months(_rails(feeds), month, month)
    return pipeline.load_report(wh, feeds, month)


def monthly_backfill(spark: SparkSession, folder: str, first: str = "2021-01",
                     last: str = "2024-12") -> DataFrame:
    wh = _warehouse(spark, "backfill")
    wh.backfill(_rails(Feeds(spark, folder)), first, last)
    return wh.transactions()


def interval_delete(spark: SparkSession, folder: str, start: str = "2023-03-10T00:00:00Z",
                    end: str = "2023-03-20T23:59:59.999999Z") -> DataFrame:
    wh = _warehouse(spark, "interval-delete")
    wh.backfill(_rails(Feeds(spark, folder)))
    wh.interval_delete(parse_instant(start), parse_instant(end))
    return wh.transactions()


def interval_reload(spark: SparkSession, folder: str, run_time: str = "2023-03-15T00:00:00Z") -> DataFrame:
    """Reloads both rails from a run time to the end of its month, over what
    had landed when the month closed; earlier rows keep their ids."""
    wh = _warehouse(spark, "interval-reload")
    start, month = parse_instant(run_time), run_time[:7]
    following = next_month(month_range(month, month)[0])
    rails = _rails(Feeds(spark, folder))
    wh.load_months({rail: feed.where(F.col("fetched_at") < F.lit(following)) for rail, feed in rails.items()}, month, month)
    for rail, feed in rails.items():
        wh.reload_interval(feed, rail, start, following - dt.timedelta(microseconds=1))
    return wh.transactions().where(F.col("month") == F.lit(f"{month}-01").cast("date"))


def _loaded(spark: SparkSession, folder: str, name: str, last: str = "2024-12") -> tuple[Warehouse, Feeds]:
    """A warehouse with both snapshots and all payments up to the month ``last``."""
    wh = _warehouse(spark, name)
    feeds = Feeds(spark, folder)
    wh.refresh_companies(feeds.companies)
    wh.refresh_rates(feeds.rates)
    wh.backfill(_rails(feeds), last=last)
    return wh, feeds


def load_findings(spark: SparkSession, folder: str) -> DataFrame:
    """What the refreshes and the backfill found wrong, per feed and record, so
    that broken records can be followed up."""
    return _loaded(spark, folder, "findings")[0].findings()


def drop_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the report views and drops them; one row per table and view
    with whether it still exists and its rows."""
    wh, _ = _loaded(spark, folder, "drop-views")
    views.publish_views(wh)
    views.drop_views(spark)
    return views.remaining(wh)


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the report views over freshly loaded tables; rows per view."""
    views.publish_views(_loaded(spark, folder, "views")[0])
    return views.view_totals(spark).drop("eur_total")


def views_follow_loads(spark: SparkSession, folder: str, last: str = "2024-12", again: str = "2023-03") -> DataFrame:
    """Publishes the report views once, then loads the month ``last`` and reloads
    the month ``again`` beneath them; each view's rows and EUR total at each stage."""
    before = (parse_instant(f"{last}-01T00:00:00Z") - dt.timedelta(days=1)).strftime("%Y-%m")
    wh, feeds = _loaded(spark, folder, "lasting-views", before)
    views.publish_views(wh)
    views.log_totals(wh, "published")
    for stage, month in (("loaded", last), ("reloaded", again)):
        wh.load_months(_rails(feeds), month, month)
        views.log_totals(wh, stage)
    return spark.read.parquet(wh.path("view_log"))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "reconcile")
    feeds = Feeds(spark, folder)
    wh.backfill(_rails(feeds))
    return wh.reconcile(Inputs(spark, folder).normalized)


def balance_snapshot_merge(spark: SparkSession, folder: str, first: str = "2021-01",
                           last: str = "2024-12") -> DataFrame:
    i = Inputs(spark, folder)
    snap = BalanceSnapshot(spark, session.fresh_folder(spark, "balance-snapshot"))
    months = month_range(first, last)
    sepa, swift = [intervals.prune_feed(feed, months[0], next_month(months[-1]))
                   for feed in (i.feeds.sepa, i.feeds.swift)]
    payments = normalize.normalized_transactions(sepa, swift)
    snap.merge_months(pricing.transaction_enriched(payments, i.rates), first, last)
    return snap.table()


# Streams. The landed feed tables are read as landing folders; each job runs
# until the available input is drained; a later run with the same paths goes on
# from its checkpoint.

def _table_pattern(folder: str, name: str) -> str:
    """A file pattern matching one landed table, whether a file or a folder of
    files (the stream source takes patterns, not single files)."""
    return f"{folder}/{name}.parque[t]"


def _landing(folder: str) -> dict[str, str]:
    return {"sepa": _table_pattern(folder, "sepa_feed"), "swift": _table_pattern(folder, "swift_feed")}


def _stream_paths(spark: SparkSession, name: str) -> streams.StreamPaths:
    session.ensure_utc(spark)
    return streams.StreamPaths(session.fresh_folder(spark, name))


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    paths = _stream_paths(spark, "ingest")
    streams.ingest(spark, _landing(folder), paths)
    return streams.raw_table(spark, paths)


def streaming_account_balance(spark: SparkSession, folder: str) -> DataFrame:
    paths = _stream_paths(spark, "stream-balance")
    prices = Inputs(spark, folder).rates
    streams.account_balances(spark, _landing(folder), prices, paths)
    return streams.balance_table(spark, paths)


def streaming_country_interactions(spark: SparkSession, folder: str) -> DataFrame:
    paths = _stream_paths(spark, "stream-countries")
    prices = Inputs(spark, folder).rates
    streams.country_interactions(spark, _landing(folder), prices, paths)
    return spark.read.parquet(paths.output("pairs")).select("account", "interaction_country")


def streaming_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    paths = _stream_paths(spark, "stream-volume")
    streams.monthly_volume(spark, _landing(folder), paths)
    return streams.volume_table(spark, paths)


def streaming_dedup_payments(spark: SparkSession, folder: str) -> DataFrame:
    paths = _stream_paths(spark, "stream-dedup")
    streams.dedup_payments(spark, _landing(folder), paths)
    return spark.read.parquet(paths.output("payments")).select(*streams.NORMALIZED_COLUMNS)


def streaming_page_records(spark: SparkSession, folder: str) -> DataFrame:
    paths = _stream_paths(spark, "stream-pages")
    streams.page_records(spark, _table_pattern(folder, "feed_pages"), paths)
    return streams.read_batches(spark, paths.output("records"), streams.RECORD_SCHEMA).drop("batch")
