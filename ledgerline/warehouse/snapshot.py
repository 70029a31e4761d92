"""A stored balance per account, kept up to date month by month.

Each merged month stores its net EUR per account as its own partition of a
delta table; merging a month again overwrites that partition, so it counts
once. The balance table is then rebuilt from the deltas: balance is the sum
of the merged months' nets and ``last_month`` the latest month with a leg.
This is the upsert "existing accounts add, new accounts are inserted", made
idempotent, and it never reads and writes the same folder in one job.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.timestamps import month_range
from ledgerline.operators.legs import legs

DELTA_SCHEMA = T.StructType([T.StructField("account", T.StringType()),
                             T.StructField("net", T.DecimalType(38, 12)),
                             T.StructField("month", T.DateType())])
BALANCE_SCHEMA = T.StructType([T.StructField("account", T.StringType()),
                               T.StructField("balance", T.DecimalType(38, 12)),
                               T.StructField("last_month", T.DateType())])


class BalanceSnapshot:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.deltas_path = f"{root.rstrip('/')}/balance_deltas"
        self.balance_path = f"{root.rstrip('/')}/balance"

    def merge_months(self, enriched: DataFrame, first: str, last: str) -> None:
        """Merge the priced rows of months ``first``..``last`` (copies
        included). One job writes every month's nets; months without legs
        are stored empty so that a repeated merge also clears them."""
        months = [m.date() for m in month_range(first, last)]
        priced = enriched.where(F.col("eur_amount").isNotNull() & F.col("month").isin(months))
        nets = (legs(priced, keep=["month"]).where(F.col("account").isNotNull())
                .groupBy("month", "account").agg(F.sum("signed").cast("decimal(38,12)").alias("net"))
                .select("account", "net", "month"))
        seen = Observation(f"merged-months-{uuid.uuid4().hex[:8]}")
        (nets.observe(seen, F.collect_set("month").alias("months"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(self.deltas_path))
        written = set(seen.get["months"])
        for month in months:
            if month not in written:
                (self.spark.createDataFrame([], T.StructType(DELTA_SCHEMA.fields[:2]))
                 .write.mode("overwrite").parquet(f"{self.deltas_path}/month={month.isoformat()}"))
        self._rebuild()

    def merge_month(self, enriched: DataFrame, month: str | dt.date) -> None:
        label = month if isinstance(month, str) else month.strftime("%Y-%m")
        self.merge_months(enriched, label, label)

    def _deltas(self) -> DataFrame:
        return self.spark.read.schema(DELTA_SCHEMA).parquet(self.deltas_path)

    def _rebuild(self) -> None:
        (self._deltas().groupBy("account")
         .agg(F.sum("net").cast("decimal(38,12)").alias("balance"), F.max("month").alias("last_month"))
         .write.mode("overwrite").parquet(self.balance_path))

    def table(self) -> DataFrame:
        return self.spark.read.schema(BALANCE_SCHEMA).parquet(self.balance_path)
