"""Landed feed tables.

A folder holds one Parquet table per feed: ``company_feed``, ``rate_feed``,
``sepa_feed``, ``swift_feed`` and ``feed_pages``, and the dated landings of the
first two in ``company_snapshots`` and ``rate_snapshots``. They are read with
their declared schemas so a job never depends on inference, and lazily, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas

FEED_SCHEMAS = {
    "company_feed": schemas.COMPANY_FEED,
    "company_snapshots": schemas.COMPANY_SNAPSHOTS,
    "rate_feed": schemas.RATE_FEED,
    "rate_snapshots": schemas.RATE_SNAPSHOTS,
    "sepa_feed": schemas.SEPA_FEED,
    "swift_feed": schemas.SWIFT_FEED,
    "feed_pages": schemas.FEED_PAGES,
}


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed feed table, with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(folder, name))


@dataclass(frozen=True)
class Feeds:
    """The landed feeds of one folder, read on demand."""

    spark: SparkSession
    folder: str

    @property
    def companies(self) -> DataFrame:
        return read_feed(self.spark, self.folder, "company_feed")

    @property
    def company_snapshots(self) -> DataFrame:
        return read_feed(self.spark, self.folder, "company_snapshots")

    @property
    def rates(self) -> DataFrame:
        return read_feed(self.spark, self.folder, "rate_feed")

    @property
    def rate_snapshots(self) -> DataFrame:
        return read_feed(self.spark, self.folder, "rate_snapshots")

    @property
    def sepa(self) -> DataFrame:
        return read_feed(self.spark, self.folder, "sepa_feed")

    @property
    def swift(self) -> DataFrame:
        return read_feed(self.spark, self.folder, "swift_feed")

    @property
    def pages(self) -> DataFrame:
        return read_feed(self.spark, self.folder, "feed_pages")
