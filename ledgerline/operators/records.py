"""Landed API responses: split into records, convert, validate.

Bodies are parsed once, element by element, into Variant, so a response of any
length can be read; a readable page has status 200 and a body that is a JSON
array and nothing else. Field checks look at each value's
Variant type, which tells a missing key (SQL null) from an explicit JSON null
(``VOID``), text from numbers, and whole from fractional numbers. All of it
is built-in and vectorised; no record passes through Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.timestamps import parse_feed_timestamp

NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"

# Record contracts per feed: (field, kind, null allowed). Kinds: text, number
# (a JSON number or numeric text), whole (a whole number), instant (usable
# ISO-8601 text).
CONTRACTS = {
    "companies": [("id", "whole", False), ("name", "text", False), ("address", "text", False),
                  ("ibans", "text", False)],
    "exchange-rates": [("currency", "text", False), ("usd_rate", "number", False),
                       ("eur_rate", "number", False)],
    "transactions/sepa": [("id", "text", False), ("payer", "text", False), ("receiver", "text", False),
                          ("amount", "number", False), ("currency", "text", True),
                          ("timestamp", "instant", False)],
    "transactions/swift": [("id", "text", False), ("sender", "text", False),
                           ("beneficiary", "text", False), ("amount", "number", False),
                           ("currency", "text", True), ("timestamp", "instant", False)],
}


def _parsed_pages(pages: DataFrame) -> DataFrame:
    # Of a repeated key the last value counts, as JSON parsers commonly have it.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Within brackets of its own, text behind the array makes a second element or an error.
    whole = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), "array<array<variant>>",
                        {"allowNonNumericNumbers": "false"})
    array = F.when(F.size(whole) == 1, whole[0])
    return pages.select("page_id", "feed", "status", "fetched_at", array.alias("_records"))


def split_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, failed): one row per element of each readable page with its
    position and the element as Variant ``value``; and the pages that were
    not readable, with the reason (``status`` or ``body``)."""
    parsed = _parsed_pages(pages)
    readable = (F.col("status") == 200) & F.col("_records").isNotNull()
    records = (parsed.where(readable)
               .select("page_id", "feed", "fetched_at", F.posexplode("_records").alias("pos", "value")))
    failed = (parsed.where(~readable)
              .select("page_id", "feed", "status", "fetched_at",
                      F.when(F.col("status") != 200, F.lit("status")).otherwise(F.lit("body")).alias("reason")))
    return records, failed


def record_text(records: DataFrame) -> DataFrame:
    """Records with the element as JSON text: page_id, feed, pos, record."""
    return records.select("page_id", "feed", F.col("pos").cast("int").alias("pos"),
                          F.to_json("value").alias("record"))


def field(value: Column, name: str) -> Column:
    """A record's field as Variant; SQL null when the key is missing."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def field_type(value: Column, name: str) -> Column:
    """Variant type name of a field: null when missing, VOID for JSON null."""
    return F.schema_of_variant(field(value, name))


def text_field(value: Column, name: str) -> Column:
    """A field's value only when it is a JSON string."""
    return F.when(field_type(value, name) == "STRING", F.try_variant_get(value, f"$.{name}", "string"))


def number_field(value: Column, name: str, dtype: str) -> Column:
    """A field's exact value from a JSON number or numeric text."""
    t = field_type(value, name)
    as_text = F.try_variant_get(value, f"$.{name}", "string")
    return (F.when(t.rlike(NUMERIC_TYPE), F.try_variant_get(value, f"$.{name}", dtype))
            .when(t == "STRING", as_text.try_cast(dtype)))


def whole_field(value: Column, name: str) -> Column:
    """A field as bigint only when it is a whole JSON number."""
    t = field_type(value, name)
    exact = F.try_variant_get(value, f"$.{name}", "decimal(38,9)")
    return F.when(t.rlike(NUMERIC_TYPE) & (exact == F.floor(exact)), exact.try_cast("bigint"))


def company_records(records: DataFrame, *keep: str) -> DataFrame:
    """Companies records in the company-feed shape (id, name, address, ibans), behind the columns to ``keep``."""
    v = F.col("value")
    return (records.where(F.col("feed") == "companies")
            .select(*keep, whole_field(v, "id").alias("id"), text_field(v, "name").alias("name"),
                    text_field(v, "address").alias("address"), text_field(v, "ibans").alias("ibans")))


def rate_records(records: DataFrame) -> DataFrame:
    """Exchange-rate records, one row per record: page_id, pos, currency,
    usd_rate, eur_rate."""
    v = F.col("value")
    return (records.where(F.col("feed") == "exchange-rates")
            .select("page_id", F.col("pos").cast("int").alias("pos"),
                    text_field(v, "currency").alias("currency"),
                    number_field(v, "usd_rate", "decimal(18,8)").alias("usd_rate"),
                    number_field(v, "eur_rate", "decimal(18,8)").alias("eur_rate")))


def _kind_ok(value: Column, name: str, kind: str) -> Column:
    t = field_type(value, name)
    if kind == "text":
        return t == "STRING"
    if kind == "number":
        return t.rlike(NUMERIC_TYPE) | ((t == "STRING") & number_field(value, name, "double").isNotNull())
    if kind == "whole":
        text_whole = F.try_variant_get(value, f"$.{name}", "string").try_cast("decimal(38,9)")
        numeric = F.when(t.rlike(NUMERIC_TYPE), F.try_variant_get(value, f"$.{name}", "decimal(38,9)")) \
            .when(t == "STRING", text_whole)
        return numeric.isNotNull() & (numeric == F.floor(numeric))
    if kind == "instant":
        return (t == "STRING") & parse_feed_timestamp(F.try_variant_get(value, f"$.{name}", "string")).isNotNull()
    raise ValueError(kind)


def _contract_errors(value: Column, contract: list[tuple[str, str, bool]]) -> Column:
    checks = []
    for name, kind, nullable in contract:
        t = field_type(value, name)
        checks.append(F.when(t.isNull(), F.lit(f"{name}:missing"))
                      .when(t == "VOID", None if nullable else F.lit(f"{name}:null"))
                      .when(~_kind_ok(value, name, kind), F.lit(f"{name}:type")))
    return F.array_sort(F.array_compact(F.array(*checks)))


def validate_records(records: DataFrame) -> DataFrame:
    """Records that break their feed's contract, with sorted error codes
    (``field:missing``, ``field:null``, ``field:type``, ``record:type``).
    Extra keys are not errors. Records are only reported, never dropped."""
    v = F.col("value")
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    errors = F.when(~is_object, F.array(F.lit("record:type")))
    for feed, contract in CONTRACTS.items():
        errors = errors.when(F.col("feed") == feed, _contract_errors(v, contract))
    errors = errors.otherwise(F.array().cast("array<string>"))
    return (records.select("page_id", F.col("pos").cast("int").alias("pos"), "feed", errors.alias("errors"))
            .where(F.size("errors") > 0))


def validate_table(feed: DataFrame, feed_name: str) -> DataFrame:
    """Rows of a typed, landed feed table whose required fields are null,
    with sorted ``field:null`` codes. Types are fixed by the table schema."""
    checks = [F.when(F.col(name).isNull(), F.lit(f"{name}:null"))
              for name, _, nullable in CONTRACTS[feed_name] if not nullable and name in feed.columns]
    errors = F.array_sort(F.array_compact(F.array(*checks)))
    return feed.withColumn("errors", errors).where(F.size("errors") > 0)


def inferred_records(records: DataFrame, feed: str | None = None) -> DataFrame:
    """Records of one feed, or of all, as columns of a schema inferred from them.

    The schema is the merge of every record's Variant schema, computed by a
    distributed aggregate (one string reaches the driver); the records are then
    cast to it. A field whose records disagree on the type becomes text. Elements
    that are not objects have no say in the schema and give rows without values."""
    mine = records.where(F.col("feed") == feed) if feed else records
    place = ["page_id", "feed", F.col("pos").cast("int").alias("pos")]
    objects = mine.where(F.schema_of_variant("value").startswith("OBJECT"))
    ddl = objects.agg(F.schema_of_variant_agg("value").alias("s")).first()["s"]
    if ddl is None or not ddl.startswith("OBJECT<"):
        return mine.select(*place, F.to_json("value").alias("record"))
    struct = re.sub(r": VARIANT\b", ": STRING", ddl.replace("OBJECT<", "STRUCT<"))
    return (mine.select(*place, F.try_variant_get("value", "$", struct).alias("r"))
            .select("page_id", "feed", "pos", "r.*"))
