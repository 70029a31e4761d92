"""Table schemas of the feeds, the stored tables and the reports."""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 4)
RATE = T.DecimalType(18, 8)

COMPANY_FEED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("ibans", T.StringType()),
])

RATE_FEED = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("usd_rate", RATE),
    T.StructField("eur_rate", RATE),
])


def payment_feed_schema(payer: str, receiver: str) -> T.StructType:
    """A landed payment feed; SEPA names its parties payer/receiver,
    SWIFT sender/beneficiary."""
    return T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField(payer, T.StringType()),
        T.StructField(receiver, T.StringType()),
        T.StructField("amount", AMOUNT),
        T.StructField("currency", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ])


SEPA_FEED = payment_feed_schema("payer", "receiver")
SWIFT_FEED = payment_feed_schema("sender", "beneficiary")

RATE_SNAPSHOTS = T.StructType([*RATE_FEED.fields, T.StructField("fetched_at", T.TimestampType())])

COMPANY_SNAPSHOTS = T.StructType([*COMPANY_FEED.fields, T.StructField("fetched_at", T.TimestampType())])

FEED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("request", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Party column names per rail, as the feeds land them.
RAIL_PARTIES = {"sepa": ("payer", "receiver"), "swift": ("sender", "beneficiary")}

# Columns that identify one payment: rows equal in all of them are copies.
PAYMENT_KEY = ["rail", "trade_id", "payer", "receiver", "amount", "currency", "timestamp"]

NORMALIZED_COLUMNS = PAYMENT_KEY + ["month", "fetched_at"]

COMPANY_TABLE = T.StructType([
    T.StructField("iban", T.StringType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("country", T.StringType()),
])

RATE_TABLE = RATE_FEED

# The stored transaction table, partitioned by (rail, month).
TRANSACTION_TABLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("trade_id", T.StringType()),
    T.StructField("payer", T.StringType()),
    T.StructField("receiver", T.StringType()),
    T.StructField("amount", AMOUNT),
    T.StructField("currency", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("rail", T.StringType()),
    T.StructField("month", T.DateType()),
])
TRANSACTION_COLUMNS = ["id", "rail", "trade_id", "payer", "receiver", "amount", "currency",
                       "timestamp", "month"]

# What refreshes and loads find wrong, partitioned by feed.
FINDINGS_TABLE = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("finding", T.StringType()),
    T.StructField("rows", T.LongType()),
])
