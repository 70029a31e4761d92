"""Reports of a monthly run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.feeds import Feeds
from ledgerline.warehouse.store import Warehouse


def _count(df: DataFrame, feed: str, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(feed).alias("feed"), name)


def load_report(wh: Warehouse, feeds: Feeds, month: str) -> DataFrame:
    """Per feed: rows read, rows in the stored table or partition after the
    run, and rows quarantined for an unusable timestamp (any month)."""
    read = (_count(feeds.companies, "companies", "rows_read")
            .unionByName(_count(feeds.rates, "exchange-rates", "rows_read"))
            .unionByName(_count(feeds.sepa, "sepa", "rows_read"))
            .unionByName(_count(feeds.swift, "swift", "rows_read")))
    written = (_count(wh.company(), "companies", "rows_written")
               .unionByName(_count(wh.rate(), "exchange-rates", "rows_written"))
               .unionByName(_count(wh.partition("sepa", month), "sepa", "rows_written"))
               .unionByName(_count(wh.partition("swift", month), "swift", "rows_written")))
    lost = wh.findings().where(F.col("finding") == "timestamp:unusable").groupBy("feed").agg(
        F.sum("rows").alias("_lost"))
    return (read.join(written, "feed").join(lost, "feed", "left")
            .select("feed", "rows_read", "rows_written", F.coalesce("_lost", F.lit(0)).alias("rows_quarantined")))
