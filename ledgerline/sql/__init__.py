"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<name>.sql`` file is the body of one report over the common
definitions in ``feeds.sql`` (parsed payments, rate and company tables,
whole payments). ``reference_sql(name)`` joins the two into one statement
over the feed tables ``company_feed``, ``rate_feed``, ``sepa_feed`` and
``swift_feed``. Tests run it in DuckDB and compare with the Spark job.
Timestamps come out as UTC wall-clock values without a zone.

A body whose first line is ``-- without: a, b`` states the report's rows
without those columns (their values are open, such as surrogate ids); it is
compared after dropping them and is not a full statement of the report.
"""

from __future__ import annotations

from importlib import resources


def _bodies() -> dict[str, str]:
    folder = resources.files(__package__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir()
            if p.name.endswith(".sql") and p.name != "feeds.sql"}


def omitted_columns(name: str) -> list[str]:
    """Columns a body leaves out because their values are open."""
    first = _bodies()[name].splitlines()[0]
    if first.startswith("-- without:"):
        return [c.strip() for c in first[len("-- without:"):].split(",")]
    return []


def available(complete_only: bool = True) -> list[str]:
    """Reports with reference SQL; by default only those it states in full."""
    return sorted(n for n in _bodies() if not (complete_only and omitted_columns(n)))


def reference_sql(name: str) -> str:
    """One DuckDB statement: the common definitions, then the report."""
    prelude = resources.files(__package__).joinpath("feeds.sql").read_text()
    return prelude.rstrip().rstrip(",") + "\n" + _bodies()[name]
