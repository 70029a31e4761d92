"""A path-based warehouse of Parquet tables.

Layout below ``root``::

    company/                    snapshot, replaced whole
    rate/                       snapshot, replaced whole
    transaction/rail=R/month=M  payments, one partition per rail and month
    findings/feed=F/after=T     what refreshes and loads found wrong in a feed, by the landing mark they went on from
    marks/feed=F                landing time up to which a payment feed is checked
    staging/...                 rows staged before a partition is rewritten

Every write goes through Spark's committer, so a failed task or a lost
executor is retried and a failed job leaves the previous data in place.
Partitions are replaced on their own: dynamic partition overwrite replaces
exactly the (rail, month) partitions that receive rows, and a partition that
should end empty is overwritten with an empty file. The SEPA and SWIFT loads
of one month touch different partitions and cannot erase each other's rows.
Overwrites are not atomic for concurrent readers; run one writer per table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions.timestamps import month_range, month_start_instant, next_month
from ledgerline.operators.intervals import interval_scan, near_page
from ledgerline.operators.keys import with_surrogate_key
from ledgerline.operators.normalize import company_accounts, company_table, rate_table
from ledgerline.operators.quality import company_findings, payment_findings, rate_findings

ONE_MICRO = dt.timedelta(microseconds=1)


# Save modes by the names callers use: replace the table, add to it, or
# refuse to write over existing data.
WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}

# Bloom filters on the ids of stored payments: a lookup skips row groups without the id.
# Most of a file is ids of random digits, which zstd halves and faster codecs leave as they are.
PAYMENT_FILES = {"parquet.bloom.filter.enabled#id": "true", "parquet.bloom.filter.enabled#trade_id": "true",
                 "parquet.bloom.filter.adaptive.enabled": "true", "compression": "zstd"}


def write_table(df: DataFrame, path: str, if_exists: str = "replace",
                partition_by: list[str] | None = None) -> None:
    """Write a batch by column name as a Parquet table at ``path``."""
    writer = df.write.mode(WRITE_MODES[if_exists])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


@dataclass
class RefreshReport:
    """What a snapshot refresh did; its findings are in the findings table."""

    table: str
    written: bool


@dataclass
class LoadReport:
    """Rows written per (rail, month) partition by one load."""

    partitions: list[tuple[str, dt.date]]
    rows_written: int


class Warehouse:
    """Stored tables below one root folder (a shared, cluster-wide path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Times in the format that has file statistics.
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        # Rows removed by the latest ``interval_delete``.
        self.last_deleted = 0

    # Paths and reads

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def partition_path(self, rail: str, month: dt.date) -> str:
        return f"{self.path('transaction')}/rail={rail}/month={month.isoformat()}"

    def table_exists(self, table: str) -> bool:
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except AnalysisException:
            return False

    def company(self) -> DataFrame:
        return self.spark.read.schema(schemas.COMPANY_TABLE).parquet(self.path("company"))

    def rate(self) -> DataFrame:
        return self.spark.read.schema(schemas.RATE_TABLE).parquet(self.path("rate"))

    def transactions(self) -> DataFrame:
        """The stored payment table with partition columns in table order."""
        return (self.spark.read.schema(schemas.TRANSACTION_TABLE).parquet(self.path("transaction"))
                .select(*schemas.TRANSACTION_COLUMNS))

    def lookup(self, table: str, key: str, value) -> DataFrame:
        """The first row of a stored table whose ``key`` equals ``value``
        (ordered by every column, so the answer is repeatable)."""
        df = {"company": self.company, "rate": self.rate, "transaction": self.transactions}[table]()
        return df.where(F.col(key) == value).orderBy(*df.columns).limit(1)

    def trades(self, trade_id: str) -> DataFrame:
        """Stored payments with a trade id, on either rail."""
        return self.transactions().where(F.col("trade_id") == trade_id)

    def page(self, rail: str, cursor: dt.datetime, limit: int) -> DataFrame:
        """The next ``limit`` stored payments of a rail after the cursor, by time and id."""
        later = self.transactions().where((F.col("rail") == rail) & (F.col("timestamp") > F.lit(cursor))
                                          & (F.col("month") >= F.lit(cursor.date().replace(day=1))))

        def until(end: dt.datetime | None) -> DataFrame:
            return later.where((F.col("timestamp") <= F.lit(end)) & (F.col("month") <= F.lit(end.date()))) if end else later

        return near_page(until, cursor, limit).orderBy("timestamp", "id").limit(limit)

    def partition(self, rail: str, month: str | dt.date) -> DataFrame:
        start = month_start_instant(month).date()
        return self.transactions().where((F.col("rail") == rail) & (F.col("month") == F.lit(start)))

    def existing_partitions(self, months: list[dt.date] | None = None) -> set[tuple[str, dt.date]]:
        """(rail, month) partitions that hold rows, of the given months or of all.
        Only the files' footers are read, on the executors."""
        found = self.transactions().select("rail", "month")
        if months is not None:
            found = found.where(F.col("month").isin(months))
        return {(p["rail"], p["month"]) for p in found.distinct().collect()}

    # Bootstrap

    def bootstrap(self) -> None:
        """Create the three tables, empty, where missing; existing tables are
        left as they are (save mode ``ignore``)."""
        empty = {"company": schemas.COMPANY_TABLE, "rate": schemas.RATE_TABLE,
                 "transaction": schemas.TRANSACTION_TABLE}
        for table, schema in empty.items():
            writer = self.spark.createDataFrame([], schema).write.mode("ignore")
            if table == "transaction":
                writer = writer.partitionBy("rail", "month")
            writer.parquet(self.path(table))

    def truncate(self, table: str) -> None:
        """Empty a snapshot table, keeping its schema."""
        schema = {"company": schemas.COMPANY_TABLE, "rate": schemas.RATE_TABLE}[table]
        write_table(self.spark.createDataFrame([], schema), self.path(table), "replace")

    # Snapshots

    def refresh_companies(self, feed: DataFrame) -> RefreshReport:
        """Replace the company table from the company feed, one row per
        account; contested accounts are left out and stored as findings, as are
        records with missing fields. An empty feed leaves the previous table."""
        if feed.isEmpty():
            return RefreshReport("company", False)
        accounts = company_accounts(feed)
        self.store_findings("companies", company_findings(feed, accounts))
        write_table(company_table(accounts), self.path("company"), "replace")
        return RefreshReport("company", True)

    def refresh_rates(self, feed: DataFrame) -> RefreshReport:
        """Replace the rate table, one row per currency; conflicting or null
        currencies are left out and stored as findings, as are rates with
        missing values. An empty feed leaves the previous table."""
        if feed.isEmpty():
            return RefreshReport("rate", False)
        self.store_findings("exchange-rates", rate_findings(feed))
        write_table(rate_table(feed), self.path("rate"), "replace")
        return RefreshReport("rate", True)

    # Findings

    def store_findings(self, feed_name: str, findings: DataFrame) -> None:
        """Replace the stored findings of one feed that is landed whole."""
        write_table(findings, f"{self.path('findings')}/feed={feed_name}/after=0", "replace")

    def landing_mark(self, feed_name: str) -> int:
        """Landing time, in microseconds, up to which a feed is checked; 0 if it never was."""
        try:
            return self.spark.read.schema("latest long").parquet(f"{self.path('marks')}/feed={feed_name}").first()["latest"]
        except AnalysisException:
            return 0

    def check_payments(self, feeds: dict[str, DataFrame]) -> None:
        """Store what is wrong in the payment feeds of the given rails: rows that
        no load can store, and missing parties or amounts, whatever their month.

        Only rows that landed after the feed's mark are read, so a load costs as
        much as what is new; a landing must be complete before it is checked.
        The findings are stored under the mark they went on from: a check that
        was cut short before it moved the mark is overwritten by the next."""
        for rail, feed in feeds.items():
            mark = self.landing_mark(rail)
            new = feed.where(F.col("fetched_at") > F.timestamp_micros(F.lit(mark))) if mark else feed
            latest = new.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
            if latest is None and mark:
                continue
            write_table(payment_findings(new, rail), f"{self.path('findings')}/feed={rail}/after={mark}", "replace")
            if latest is not None:
                write_table(self.spark.createDataFrame([(latest,)], "latest long"), f"{self.path('marks')}/feed={rail}", "replace")

    def findings(self) -> DataFrame:
        """feed, record_key, finding, rows: what all refreshes and loads found."""
        stored = self.spark.read.schema(schemas.FINDINGS_TABLE).parquet(self.path("findings"))
        return stored.groupBy("feed", "record_key", "finding").agg(F.sum("rows").alias("rows"))

    # Payments

    def _staged(self, path: str) -> DataFrame:
        """Staged rows, clustered for the write; adaptive execution splits a
        (rail, month) that is too large for one task."""
        return (self.spark.read.schema(schemas.TRANSACTION_TABLE).parquet(path)
                .select(*schemas.TRANSACTION_COLUMNS).hint("rebalance", "rail", "month"))

    def _replace_partitions(self, rows: DataFrame, targets: list[tuple[str, dt.date]]) -> LoadReport:
        """Write keyed rows over the target partitions; targets that get no
        row are overwritten empty. Other partitions are not touched. Rows must
        come clustered by (rail, month), so that each partition gets few files."""
        seen = Observation(f"partitions-{uuid.uuid4().hex[:8]}")
        # Within a file rows go by time, so that its statistics tell row groups apart.
        ordered = rows.sortWithinPartitions("rail", "month", "timestamp")
        observed = ordered.observe(seen, F.collect_set(F.struct("rail", "month")).alias("parts"),
                                   F.count(F.lit(1)).alias("rows"))
        (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**PAYMENT_FILES)
         .partitionBy("rail", "month").parquet(self.path("transaction")))
        metrics = seen.get
        written = {(p["rail"], p["month"]) for p in metrics["parts"]}
        data_schema = T.StructType([f for f in schemas.TRANSACTION_TABLE.fields
                                    if f.name not in ("rail", "month")])
        unwritten = sorted({month for _, month in set(targets) - written})
        existing = self.existing_partitions(unwritten) if unwritten else set()
        for rail, month in targets:
            if (rail, month) not in written and (rail, month) in existing:
                (self.spark.createDataFrame([], data_schema).write.mode("overwrite")
                 .parquet(self.partition_path(rail, month)))
        return LoadReport(sorted(written), int(metrics["rows"]))

    def load_months(self, feeds: dict[str, DataFrame], first: str, last: str) -> LoadReport:
        """Check the feeds of the given rails and load every month from ``first``
        to ``last``, replacing exactly the (rail, month) partitions of the range."""
        self.check_payments(feeds)
        return self._load_months(feeds, first, last)

    def _load_months(self, feeds: dict[str, DataFrame], first: str, last: str) -> LoadReport:
        months = month_range(first, last)
        start, end = months[0], next_month(months[-1]) - ONE_MICRO
        rows = None
        for rail, feed in feeds.items():
            part = interval_scan(feed, rail, start, end)
            rows = part if rows is None else rows.unionByName(part)
        # One shuffle for both steps: ranges of time cluster the rows for the write and
        # hold all copies of a payment, which the key numbers. It carries no ids yet.
        keyed = with_surrogate_key(rows.repartitionByRange("rail", "timestamp", "trade_id"))
        targets = [(rail, m.date()) for rail in feeds for m in months]
        return self._replace_partitions(keyed, targets)

    def load_month(self, feed: DataFrame, rail: str, month: str) -> LoadReport:
        """Load one calendar month of one rail, replacing only that partition."""
        return self.load_months({rail: feed}, month, month)

    def backfill(self, feeds: dict[str, DataFrame], first: str = "2021-01", last: str = "2024-12",
                 months_per_job: int = 24, skip: set[str] | None = None) -> list[LoadReport]:
        """Load a range of months in chunks, each chunk one job.

        Every chunk replaces its own partitions, so a backfill stopped part
        way can simply run again (or pass the finished months as ``skip``)
        and ends with the same table."""
        skip = skip or set()
        todo = [m for m in month_range(first, last) if m.strftime("%Y-%m") not in skip]
        self.check_payments(feeds)
        reports = []
        for i in range(0, len(todo), months_per_job):
            chunk = todo[i:i + months_per_job]
            # Only contiguous runs share a job, so skipped months stay untouched.
            runs, run = [], [chunk[0]]
            for m in chunk[1:]:
                if m == next_month(run[-1]):
                    run.append(m)
                else:
                    runs.append(run)
                    run = [m]
            runs.append(run)
            for r in runs:
                reports.append(self._load_months(feeds, r[0].strftime("%Y-%m"), r[-1].strftime("%Y-%m")))
        return reports

    def reload_interval(self, feed: DataFrame, rail: str, start: dt.datetime, end: dt.datetime) -> LoadReport:
        """Replace one rail's stored rows with a time in [start, end] by the
        feed's rows of that range, keeping the rest of the touched months
        (with their ids). Used to reload from a run time to the month's end."""
        self.check_payments({rail: feed})
        dates = set(m.date() for m in month_range(start.strftime("%Y-%m"), end.strftime("%Y-%m")))
        inside = F.coalesce(F.col("timestamp").between(F.lit(start), F.lit(end)), F.lit(False))
        kept = (self.transactions().where((F.col("rail") == rail) & F.col("month").isin(sorted(dates)))
                .where(~inside))
        fresh = with_surrogate_key(interval_scan(feed, rail, start, end))
        staging = f"{self.path('staging')}/reload-{uuid.uuid4().hex[:12]}"
        kept.unionByName(fresh).write.mode("errorifexists").partitionBy("rail", "month").parquet(staging)
        return self._replace_partitions(self._staged(staging), sorted((rail, d) for d in dates))

    def interval_delete(self, start: dt.datetime, end: dt.datetime) -> list[tuple[str, dt.date]]:
        """Delete stored payments with a timestamp in [start, end] on every rail.

        Only the months the interval touches are read (partition pruning),
        their survivors are staged in a fresh folder, then those partitions
        are replaced from the staged copy; ids of survivors are kept."""
        months = month_range(start.strftime("%Y-%m"), end.strftime("%Y-%m"))
        dates = [m.date() for m in months]
        touched = self.transactions().where(F.col("month").isin(dates))
        inside = F.coalesce(F.col("timestamp").between(F.lit(start), F.lit(end)), F.lit(False))
        staging = f"{self.path('staging')}/delete-{uuid.uuid4().hex[:12]}"
        counted = Observation(f"deleted-{uuid.uuid4().hex[:8]}")
        (touched.observe(counted, F.count(F.when(inside, 1)).alias("deleted"))
         .where(~inside).write.mode("errorifexists").partitionBy("rail", "month").parquet(staging))
        self.last_deleted = int(counted.get["deleted"])
        targets = sorted(self.existing_partitions(dates))
        self._replace_partitions(self._staged(staging), targets)
        return targets

    # Checks

    def reconcile(self, normalized: DataFrame) -> DataFrame:
        """Per rail and month, feed rows against stored rows, comparing every
        column but id and fetched_at, with multiplicity."""
        cols = [c for c in schemas.TRANSACTION_COLUMNS if c != "id"]
        # One aggregation over both tables, each row counted on its own side.
        def side(df: DataFrame, feed: int) -> DataFrame:
            return df.select(*cols, F.lit(feed).alias("_feed"), F.lit(1 - feed).alias("_stored"))

        keyed = (side(normalized, 1).unionByName(side(self.transactions(), 0)).groupBy(*cols)
                 .agg(F.sum("_feed").alias("_feed"), F.sum("_stored").alias("_stored")))
        return (keyed.groupBy("rail", "month")
                .agg(F.sum("_feed").cast("bigint").alias("feed_rows"),
                     F.sum("_stored").cast("bigint").alias("stored_rows"),
                     F.sum(F.greatest(F.col("_feed") - F.col("_stored"), F.lit(0))).cast("bigint").alias("missing"),
                     F.sum(F.greatest(F.col("_stored") - F.col("_feed"), F.lit(0))).cast("bigint").alias("extra")))
