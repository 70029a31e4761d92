"""Published views over the stored tables.

``transaction_enriched`` is created first and the two reports read it, so
they are created after it and dropped before it. The views are catalog views:
other sessions see them, and with a persistent catalog (such as a Hive
metastore) later applications do too. They name the folders of the tables, not
their files, so each query sees what is stored at that moment and no load needs
to publish again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.warehouse.store import Warehouse, write_table

# Each view's statement over the tables' folders and the views before it. The
# rate table is small: adaptive execution broadcasts it once it has measured it.
# Legs are dealt out once, by account and one of eight parts, in which equal legs
# meet. So a busy account is spread over several tasks, and none has more than
# eight sums to add up, however many tasks there are.
VIEWS = {
    "transaction_enriched": """
        SELECT t.rail, t.trade_id, t.payer, t.receiver, t.amount, t.currency, t.timestamp, t.month,
               t.amount * r.eur_rate AS eur_amount,
               substring(t.payer, 1, 2) AS country_payer, substring(t.receiver, 1, 2) AS country_receiver
        FROM {transaction} t JOIN {rate} r ON t.currency = r.currency""",
    "account_balance": """
        WITH legs AS (
            SELECT leg.account, leg.signed, pmod(hash(leg.signed), 8) AS part
            FROM (SELECT explode(array(struct(payer AS account, -eur_amount AS signed),
                                       struct(receiver AS account, eur_amount AS signed))) AS leg
                  FROM transaction_enriched WHERE eur_amount IS NOT NULL)
            WHERE leg.account IS NOT NULL
            DISTRIBUTE BY account, part),
        parts AS (SELECT account, part, sum(signed) AS signed
                  FROM (SELECT DISTINCT account, part, signed FROM legs) GROUP BY account, part),
        balances AS (SELECT account, sum(signed) AS sum FROM parts GROUP BY account)
        SELECT c.name, b.account, b.sum FROM balances b JOIN {company} c ON c.iban = b.account""",
    "interacted_countries": """
        SELECT DISTINCT pair.account, pair.interaction_country
        FROM (SELECT explode(array(struct(payer AS account, country_receiver AS interaction_country),
                                   struct(receiver AS account, country_payer AS interaction_country))) AS pair
              FROM transaction_enriched)
        ORDER BY account NULLS LAST, interaction_country NULLS LAST""",
}
# The column whose sum tells whether a view's amounts are right.
TOTALS = {"transaction_enriched": "eur_amount", "account_balance": "sum"}


def publish_views(warehouse: Warehouse) -> list[str]:
    """Create or replace the three views in dependency order. The payment table
    must hold a partition, since its columns are read from the stored files."""
    folders = {name: "parquet.`{}`".format(warehouse.path(name).replace("`", "``"))
               for name in ("company", "rate", "transaction")}
    for name, body in VIEWS.items():
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {body.format(**folders)}")
    return list(VIEWS)


def drop_views(spark: SparkSession) -> None:
    """Drop the views, readers first; those already gone are skipped."""
    for name in reversed(VIEWS):
        spark.sql(f"DROP VIEW IF EXISTS {name}")


def remaining(warehouse: Warehouse) -> DataFrame:
    """object_name, kind, present, row_count for the stored tables and the views;
    no count for what is gone."""
    spark, found = warehouse.spark, None
    tables = {"company": warehouse.company, "rate": warehouse.rate, "transaction": warehouse.transactions}
    for name in [*tables, *VIEWS]:
        kind = "table" if name in tables else "view"
        present = warehouse.table_exists(name) if name in tables else spark.catalog.tableExists(name)
        source = (tables[name]() if name in tables else spark.table(name)) if present else None
        count = source.agg(F.count(F.lit(1)).alias("row_count")) if present else \
            spark.range(1).select(F.lit(None).cast("bigint").alias("row_count"))
        row = count.select(F.lit(name).alias("object_name"), F.lit(kind).alias("kind"),
                           F.lit(present).alias("present"), "row_count")
        found = row if found is None else found.unionByName(row)
    return found


def view_totals(spark: SparkSession) -> DataFrame:
    """view_name, row_count and eur_total (null for the view without amounts)."""
    out = None
    for name in VIEWS:
        total = F.sum(TOTALS[name]) if name in TOTALS else F.lit(None)
        row = (spark.table(name).agg(F.count(F.lit(1)).alias("row_count"),
                                     total.cast("decimal(38,12)").alias("eur_total"))
               .select(F.lit(name).alias("view_name"), "row_count", "eur_total"))
        out = row if out is None else out.unionByName(row)
    return out


def log_totals(warehouse: Warehouse, stage: str) -> None:
    """Add the views' totals of this moment to the stored log."""
    write_table(view_totals(warehouse.spark).select(F.lit(stage).alias("stage"), "*"),
                warehouse.path("view_log"), "append")
