"""Stored tables: reloads are repeatable, isolated per (rail, month), and lose nothing."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs, session
from ledgerline.functions.timestamps import parse_instant
from ledgerline.operators import normalize, pricing
from ledgerline.sources.feeds import Feeds
from ledgerline.warehouse import views
from ledgerline.warehouse.snapshot import BalanceSnapshot
from ledgerline.warehouse.store import Warehouse
from tests.feeds import d, landed, write_feeds

COLS = ["rail", "trade_id", "payer", "receiver", "amount", "currency", "timestamp", "month"]


def fresh(spark) -> Warehouse:
    wh = Warehouse(spark, session.fresh_folder(spark, "test-wh"))
    wh.bootstrap()
    return wh


def rows(df, cols=COLS):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_load_month_partition(spark, sf0001):
    feeds = Feeds(spark, sf0001)
    wh = fresh(spark)
    wh.load_month(feeds.swift, "swift", "2023-03")
    wh.load_month(feeds.sepa, "sepa", "2023-03")
    first = wh.partition("sepa", "2023-03")
    expected = normalize.normalize_rail(feeds.sepa, "sepa").where(F.col("month") == dt.date(2023, 3, 1))
    assert rows(first) == rows(expected)
    ids = [r["id"] for r in first.collect()]
    assert None not in ids and len(ids) == len(set(ids))
    # A rerun gives the same rows and ids; the other rail is untouched.
    swift_before = rows(wh.partition("swift", "2023-03"), ["id"] + COLS)
    before = rows(first, ["id"] + COLS)
    wh.load_month(feeds.sepa, "sepa", "2023-03")
    assert rows(wh.partition("sepa", "2023-03"), ["id"] + COLS) == before
    assert rows(wh.partition("swift", "2023-03"), ["id"] + COLS) == swift_before
    assert wh.transactions().where(F.col("month") != dt.date(2023, 3, 1)).count() == 0


def test_month_that_became_empty_is_cleared(spark):
    sepa = [("p1", "NL01", "DE01", d(10), "EUR", "2023-03-05T10:00:00Z", landed("2023-03-05T10:00:00Z"))]
    full = write_feeds(spark, sepa=sepa)
    empty = write_feeds(spark)
    wh = fresh(spark)
    wh.load_month(Feeds(spark, full).sepa, "sepa", "2023-03")
    assert wh.partition("sepa", "2023-03").count() == 1
    wh.load_month(Feeds(spark, empty).sepa, "sepa", "2023-03")
    assert wh.partition("sepa", "2023-03").count() == 0


def test_backfill_resume_equals_full_and_reconciles(spark, sf0001):
    feeds = Feeds(spark, sf0001)
    rails = {"sepa": feeds.sepa, "swift": feeds.swift}
    full = fresh(spark)
    full.backfill(rails, "2021-01", "2024-12", months_per_job=16)
    resumed = fresh(spark)
    resumed.backfill(rails, "2021-01", "2022-06", months_per_job=5)
    done = {f"{y}-{m:02d}" for y in (2021, 2022) for m in range(1, 13) if (y, m) <= (2022, 6)}
    resumed.backfill(rails, "2021-01", "2024-12", months_per_job=7, skip=done)
    assert rows(resumed.transactions(), ["id"] + COLS) == rows(full.transactions(), ["id"] + COLS)
    normalized = jobs.Inputs(spark, sf0001).normalized
    report = full.reconcile(normalized).collect()
    assert report and all(r["missing"] == 0 and r["extra"] == 0 for r in report)


def test_interval_delete_keeps_ids_and_other_months(spark, sf0001):
    feeds = Feeds(spark, sf0001)
    wh = fresh(spark)
    wh.backfill({"sepa": feeds.sepa, "swift": feeds.swift}, "2023-01", "2023-05")
    before = wh.transactions()
    start, end = parse_instant("2023-03-10T00:00:00Z"), parse_instant("2023-03-20T23:59:59.999999Z")
    outside = before.where(~F.col("timestamp").between(F.lit(start), F.lit(end)))
    expected = rows(outside, ["id"] + COLS)
    n_inside = before.count() - outside.count()
    def untouched_files():
        return {f for f in wh.transactions().inputFiles() if "month=2023-03-01" not in f}

    files_before = untouched_files()
    wh.interval_delete(start, end)
    assert rows(wh.transactions(), ["id"] + COLS) == expected
    assert wh.last_deleted == n_inside > 0
    assert untouched_files() == files_before


def test_refresh_skips_empty_feed(spark, sf0001):
    wh = fresh(spark)
    report = wh.refresh_companies(Feeds(spark, sf0001).companies)
    assert report.written
    n = wh.company().count()
    empty = write_feeds(spark)
    again = wh.refresh_companies(Feeds(spark, empty).companies)
    assert not again.written and wh.company().count() == n
    assert wh.refresh_rates(Feeds(spark, empty).rates).written is False


def test_snapshot_merge_is_idempotent(spark, sf0001):
    i = jobs.Inputs(spark, sf0001)
    enriched = pricing.transaction_enriched(i.normalized, i.rates)
    snap = BalanceSnapshot(spark, session.fresh_folder(spark, "test-snap"))
    for month in ("2021-01", "2021-02", "2021-02", "2021-03"):
        snap.merge_month(enriched, month)
    once = BalanceSnapshot(spark, session.fresh_folder(spark, "test-snap"))
    once.merge_months(enriched, "2021-01", "2021-03")
    assert rows(snap.table(), ["account", "balance", "last_month"]) == \
        rows(once.table(), ["account", "balance", "last_month"])


def test_views_match_queries(spark, sf0001):
    feeds = Feeds(spark, sf0001)
    wh = fresh(spark)
    wh.refresh_companies(feeds.companies)
    wh.refresh_rates(feeds.rates)
    wh.backfill({"sepa": feeds.sepa, "swift": feeds.swift})
    views.publish_views(wh)
    views.publish_views(wh)
    assert rows(spark.table("account_balance"), ["name", "account", "sum"]) == \
        rows(jobs.account_balance(spark, sf0001), ["name", "account", "sum"])
    assert spark.table("interacted_countries").count() == jobs.interacted_countries(spark, sf0001).count()
    views.drop_views(spark)
    assert not spark.catalog.tableExists("transaction_enriched")


def test_monthly_load_report(spark, sf0001):
    report = {r["feed"]: r for r in jobs.monthly_load(spark, sf0001).collect()}
    feeds = Feeds(spark, sf0001)
    assert report["sepa"]["rows_read"] == feeds.sepa.count()
    assert report["companies"]["rows_quarantined"] == 0
    quarantined = jobs.payment_quarantine(spark, sf0001).where(F.array_contains("reasons", "no_timestamp"))
    assert report["sepa"]["rows_quarantined"] + report["swift"]["rows_quarantined"] == quarantined.count()
    assert report["swift"]["rows_written"] == jobs.swift_interval_scan(spark, sf0001).count()


def test_write_modes(spark):
    from ledgerline.warehouse.store import write_table
    path = session.fresh_folder(spark, "test-modes") + "/t"
    df = spark.createDataFrame([(1,)], "x int")
    write_table(df, path, "fail")
    write_table(df, path, "append")
    assert spark.read.parquet(path).count() == 2
    write_table(df, path, "replace")
    assert spark.read.parquet(path).count() == 1
    with pytest.raises(Exception):
        write_table(df, path, "fail")


def test_backfill_makes_no_empty_partitions(spark):
    sepa = [("p1", "NL01", "DE01", d(10), "EUR", "2023-03-05T10:00:00Z", landed("2023-03-05T10:00:00Z"))]
    folder = write_feeds(spark, sepa=sepa)
    wh = fresh(spark)
    feeds = Feeds(spark, folder)
    wh.backfill({"sepa": feeds.sepa, "swift": feeds.swift}, "2023-01", "2023-06")
    assert wh.existing_partitions() == {("sepa", dt.date(2023, 3, 1))}


def test_snapshot_month_that_lost_its_legs(spark):
    rate = [("EUR", d(1.1), d(1))]
    row = ("p1", "NL01", "DE01", d(10), "EUR", "2023-03-05T10:00:00Z", landed("2023-03-05T10:00:00Z"))
    with_row, without = write_feeds(spark, rates=rate, sepa=[row]), write_feeds(spark, rates=rate)
    snap = BalanceSnapshot(spark, session.fresh_folder(spark, "test-snap"))
    snap.merge_month(jobs.transaction_enriched(spark, with_row), "2023-03")
    assert snap.table().count() == 2
    snap.merge_month(jobs.transaction_enriched(spark, without), "2023-03")
    assert snap.table().count() == 0


def test_reload_part_of_a_month_keeps_the_rest(spark, sf0001):
    feeds = Feeds(spark, sf0001)
    wh = fresh(spark)
    wh.load_month(feeds.sepa, "sepa", "2023-03")
    before = rows(wh.partition("sepa", "2023-03"), ["id"] + COLS)
    start, end = parse_instant("2023-03-16T00:00:00Z"), parse_instant("2023-03-31T23:59:59.999999Z")
    wh.reload_interval(feeds.sepa, "sepa", start, end)
    assert rows(wh.partition("sepa", "2023-03"), ["id"] + COLS) == before
    wh.truncate("company")
    assert wh.company().count() == 0


def test_both_rails_load_one_month_at_once(spark, sf0001):
    from concurrent.futures import ThreadPoolExecutor
    feeds = Feeds(spark, sf0001)
    wh = fresh(spark)
    with ThreadPoolExecutor(2) as pool:
        done = [pool.submit(wh.load_month, feed, rail, "2023-03")
                for rail, feed in (("sepa", feeds.sepa), ("swift", feeds.swift))]
        for job in done:
            job.result()
    march = dt.date(2023, 3, 1)
    for rail, feed in (("sepa", feeds.sepa), ("swift", feeds.swift)):
        expected = normalize.normalize_rail(feed, rail).where(F.col("month") == march)
        assert rows(wh.partition(rail, "2023-03")) == rows(expected)


def test_interval_reload_adds_late_rows_after_the_run_time(spark, sf0001):
    feeds = Feeds(spark, sf0001)
    stored = jobs.interval_reload(spark, sf0001)
    march, run = dt.date(2023, 3, 1), F.lit("2023-03-15T00:00:00Z").cast("timestamp")
    usable = normalize.normalized_transactions(feeds.sepa, feeds.swift).where(F.col("month") == march)
    closed = F.lit("2023-04-01T00:00:00Z").cast("timestamp")
    assert rows(stored) == rows(usable.where((F.col("timestamp") >= run) | (F.col("fetched_at") < closed)))
    assert stored.select("id").distinct().count() == stored.count()


def test_dropped_views_leave_the_tables(spark, sf0001):
    got = {r["object_name"]: r for r in jobs.drop_views(spark, sf0001).collect()}
    assert {n for n, r in got.items() if r["present"]} == {"company", "rate", "transaction"}
    assert all((r["row_count"] or 0) > 0 for r in got.values() if r["present"])


def test_views_follow_later_loads(spark, sf0001):
    got = {(r["stage"], r["view_name"]): (r["row_count"], r["eur_total"])
           for r in jobs.views_follow_loads(spark, sf0001).collect()}
    other = spark.newSession()
    for name in views.VIEWS:
        query = getattr(jobs, name)(spark, sf0001)
        total = query.agg(F.sum(views.TOTALS[name])).first()[0] if name in views.TOTALS else None
        assert got["loaded", name] == got["reloaded", name] == (query.count(), total)
        assert other.table(name).count() == query.count()
    assert got["published", "transaction_enriched"][0] < got["loaded", "transaction_enriched"][0]


def test_a_load_shuffles_payments_once(spark, sf0001, monkeypatch):
    wh, feeds, written = fresh(spark), Feeds(spark, sf0001), []
    monkeypatch.setattr(wh, "_replace_partitions", lambda rows, targets: written.append(rows))
    wh.load_months({"sepa": feeds.sepa, "swift": feeds.swift}, "2023-03", "2023-04")
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning(rail") == 1


def _shuffled(node) -> list[int]:
    """Rows that each exchange of an executed plan wrote."""
    own = [node.metrics().apply("shuffleRecordsWritten").value()] if node.nodeName() == "Exchange" else []
    children = node.children()
    return own + [n for i in range(children.size()) for n in _shuffled(children.apply(i))]


def test_the_balance_view_adds_up_few_sums_an_account(spark):
    """2,000 made-up payments of different amounts between two accounts, on 64 shuffle partitions."""
    at = "2023-03-01T00:00:00Z"
    folder = write_feeds(spark, [(1, "A", "a", "['NL01']")], [("EUR", d(1), d(1))],
                         [(str(i), "NL01", "DE01", d(i), "EUR", at, landed(at)) for i in range(1, 2001)])
    wh, feeds = fresh(spark), Feeds(spark, folder)
    wh.refresh_companies(feeds.companies)
    wh.refresh_rates(feeds.rates)
    wh.load_month(feeds.sepa, "sepa", "2023-03")
    views.publish_views(wh)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64", "spark.sql.autoBroadcastJoinThreshold": "10MB"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        balance = spark.table("account_balance")
        assert [tuple(r) for r in balance.collect()] == [("A", "NL01", d(-2001000))]
        legs, *sums = sorted(_shuffled(balance._jdf.queryExecution().executedPlan()), reverse=True)
        assert legs == 4000 and sum(sums) <= 2 * 8
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
        views.drop_views(spark)


def test_findings_are_stored_once(spark):
    folder = write_feeds(
        spark, companies=[(1, "A", None, "['X1']"), (1, "A", None, "['X1']"), (2, "B", "b", "['X1','X2']")],
        rates=[("EUR", d(1), d(1)), ("USD", None, d(1)), ("USD", d(1), d(1))],
        sepa=[("p", None, "X2", None, "EUR", "2023-03-01T00:00:00Z", landed("2023-03-01T00:00:00Z"))] * 2,
        swift=[("q", "X1", "X2", d(1), "EUR", "soon", landed("2023-03-01T00:00:00Z"))])
    expected = Counter([
        ("companies", "1", "address:null", 2), ("companies", "X1", "key:violation", 2),
        ("exchange-rates", "USD", "usd_rate:null", 1), ("exchange-rates", "USD", "key:violation", 2),
        ("sepa", "p", "payer:null", 2), ("sepa", "p", "amount:null", 2), ("swift", "q", "timestamp:unusable", 1)])
    wh, feeds = fresh(spark), Feeds(spark, folder)
    for _ in range(2):
        wh.refresh_companies(feeds.companies)
        wh.refresh_rates(feeds.rates)
        wh.backfill({"sepa": feeds.sepa, "swift": feeds.swift}, "2023-03", "2023-04")
        assert rows(wh.findings(), ["feed", "record_key", "finding", "rows"]) == expected
    assert wh.transactions().count() == 2


def _scanned(df) -> int:
    """Rows that the only scan of a plan hands on after skipping row groups."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.apply(0).metrics().apply("numOutputRows").value()


def test_lookups_and_pages_skip_row_groups(spark):
    """20,000 made-up payments of one month in small row groups."""
    start = parse_instant("2023-03-01T00:00:00Z")
    sepa = spark.range(20_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("id"), F.lit("NL01").alias("payer"), F.lit("DE01").alias("receiver"),
        F.lit(1).cast("decimal(18,4)").alias("amount"), F.lit("EUR").alias("currency"),
        F.date_format(F.timestamp_seconds(F.lit(int(start.timestamp())) + F.pmod(F.xxhash64("id"), F.lit(2_600_000))),
                      "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"), F.lit(start).alias("fetched_at"))
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.set("parquet.block.size", "100000")
    try:
        wh = fresh(spark)
        wh.load_month(sepa, "sepa", "2023-03")
    finally:
        settings.unset("parquet.block.size")
    stored = wh.transactions().collect()
    wanted = stored[7]
    assert wh.trades(wanted["trade_id"]).collect() == [wanted]
    assert _scanned(wh.trades(wanted["trade_id"])) < len(stored) / 4
    cursor = parse_instant("2023-03-15T00:00:00Z")
    page = wh.page("sepa", cursor, 100).collect()
    assert page == sorted((r for r in stored if r["timestamp"].astimezone(dt.timezone.utc) > cursor), key=lambda r: (r["timestamp"], r["id"]))[:100]
    near = wh.transactions().where((F.col("timestamp") > F.lit(cursor)) & (F.col("timestamp") <= F.lit(cursor + dt.timedelta(days=1))))
    assert _scanned(near) < len(stored) / 4
    assert wh.page("sepa", cursor, 30_000).count() == sum(r["timestamp"].astimezone(dt.timezone.utc) > cursor for r in stored)


def test_a_second_load_checks_only_new_landings(spark):
    first, second, bad = "2023-03-05T10:00:00Z", "2023-03-06T10:00:00Z", "2023-03-07T10:00:00Z"
    rows_ = [("a", None, "DE01", d(1), "EUR", first, landed(first)), ("b", "NL01", "DE01", d(1), "EUR", "N/A", landed(first)),
             ("a", None, "DE01", d(2), "EUR", second, landed(second)), ("c", "NL01", None, d(1), "EUR", "", landed(bad))]
    feed = Feeds(spark, write_feeds(spark, sepa=rows_)).sepa
    wh = fresh(spark)
    wh.load_month(feed.where(F.col("fetched_at") <= F.lit(landed(first))), "sepa", "2023-03")
    # What has been checked is not read again: a changed old row gives no finding.
    changed = feed.withColumn("amount", F.when(F.col("fetched_at") > F.lit(landed(first)), F.col("amount")))
    wh.load_month(changed, "sepa", "2023-03")
    want = {("a", "payer:null"): 2, ("b", "timestamp:unusable"): 1, ("c", "receiver:null"): 1, ("c", "timestamp:unusable"): 1}
    for _ in range(2):
        assert {(r["record_key"], r["finding"]): r["rows"] for r in wh.findings().collect()} == want
        # A check cut short before it moved its mark is repeated without doubling.
        spark.createDataFrame([(int(landed(first).timestamp() * 1_000_000),)], "latest long").write.mode("overwrite").parquet(f"{wh.path('marks')}/feed=sepa")
        wh.load_month(feed, "sepa", "2023-03")
