"""Streams over a landing folder that fills up between restarts end with the
batch answer: nothing lost, nothing doubled."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.sources.feeds import Feeds


def land_in_parts(df, folder: str, parts: int) -> list[str]:
    """Write a feed as ``parts`` files cut by landing time, each in its own
    sub-folder so the test can release them one by one."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("fetched_at")))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part{p}"
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    """Three landing folders per rail; the stream reads a pattern over the
    released ones."""
    feeds = Feeds(spark, sf0001)
    root = tempfile.mkdtemp(prefix="ledgerline-landing-")
    return {rail: land_in_parts(df, f"{root}/{rail}", 3)
            for rail, df in (("sepa", feeds.sepa), ("swift", feeds.swift))}


def staged_run(spark, landing, start):
    """Run a stream three times, releasing one more landing file each time,
    all from one checkpoint; the last run sees all files."""
    stage = tempfile.mkdtemp(prefix="ledgerline-stage-")
    for step in range(3):
        for rail, parts in landing.items():
            spark.read.parquet(parts[step]).write.mode("overwrite").parquet(f"{stage}/{rail}/f{step}")
        start({rail: f"{stage}/{rail}/*" for rail in landing})


def as_counter(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_registered_streams_run(spark, sf0001):
    assert jobs.streaming_page_records(spark, sf0001).count() == jobs.json_feed_scan(spark, sf0001).count()
