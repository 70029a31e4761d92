"""Rate snapshots: what changes between two of them. All rates are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline import jobs, schemas
from ledgerline.plans.rates import snapshot_changes, snapshot_pair
from tests.feeds import UTC, d

DAYS = [dt.datetime(2024, 5, day, 6, tzinfo=UTC) for day in (1, 2, 3)]


def test_changes_between_the_latest_snapshots(spark):
    rows = [("AAA", d(9), d(9), DAYS[0]),
            ("AAA", d(1), d(1), DAYS[1]), ("BBB", d(1), None, DAYS[1]), ("CCC", d(1), d(2), DAYS[1]),
            ("CCC", d(1), d(2), DAYS[1]), ("DDD", d(1), d(1), DAYS[1]), ("EEE", d(1), d(1), DAYS[1]),
            ("AAA", d(1), d(1), DAYS[2]), ("BBB", d(1), None, DAYS[2]), ("CCC", d(1), d(3), DAYS[2]),
            ("EEE", d(1), d(1), DAYS[2]), ("EEE", d(2), d(1), DAYS[2]), ("FFF", None, d(1), DAYS[2])]
    snapshots = spark.createDataFrame(rows, schemas.RATE_SNAPSHOTS)
    got = {r["currency"]: r["change"] for r in snapshot_changes(snapshot_pair(snapshots)).collect()}
    assert got == {"CCC": "changed", "DDD": "removed", "EEE": "removed", "FFF": "added"}
    got = {r["currency"]: r["change"] for r in snapshot_changes(snapshot_pair(snapshots, DAYS[2], DAYS[0])).collect()}
    assert got == {"AAA": "changed", "BBB": "removed", "CCC": "removed", "FFF": "removed"}
    assert snapshot_pair(snapshots.where("fetched_at < '2024-05-02'")).count() == 0
    assert snapshot_pair(snapshots.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_revaluation_turns_its_sign_with_the_snapshots(spark, data_root, name):
    folder = f"{data_root}/{name}"
    times = [r[0] for r in spark.sql(f"SELECT DISTINCT date_format(fetched_at, \"yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'\") AS t "
                                     f"FROM parquet.`{folder}/rate_snapshots.parquet` ORDER BY t DESC LIMIT 2").collect()]
    ahead = {r["account"]: r for r in jobs.balance_revaluation(spark, folder).collect()}
    back = {r["account"]: r for r in jobs.balance_revaluation(spark, folder, old=times[0], new=times[1]).collect()}
    assert ahead and ahead.keys() == back.keys()
    for account, r in ahead.items():
        assert r["difference"] == r["new_balance"] - r["old_balance"] == -back[account]["difference"]
