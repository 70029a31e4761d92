"""Each report equals its reference SQL, run in DuckDB over the same feeds."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.sql import available, omitted_columns, reference_sql
from tests.compare import assert_same

# Jobs that store tables or run streams take longer; they are checked on the
# dirty copy only.
SLOW = {"interval_delete", "monthly_backfill", "incremental_ingest", "streaming_account_balance",
        "streaming_monthly_volume", "streaming_country_interactions"}


@pytest.mark.parametrize("name", available(complete_only=False))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder_name):
    if name in SLOW and folder_name != "odd":
        pytest.skip("checked on the dirty copy")
    folder = f"{data_root}/{folder_name}"
    df = getattr(jobs, name)(spark, folder).drop(*omitted_columns(name))
    assert_same(df, folder, reference_sql(name))
