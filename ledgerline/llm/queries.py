"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontamination,
    line_quality,
    main_text,
    metric_search,
    mixing,
    near_duplicates,
    personal_data,
    ranked_search,
    repeated_lines,
    token_counts,
    vector_links,
    web_archive,
)
from ledgerline.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts of the four base kinds, their digest, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    base = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in base],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    schedule, sizes = mixing.mix(_table(spark, folder, "documents"))
    taken = schedule.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate group (three-word shingles, 85 percent in common) and whether it is kept."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), width=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and the digest of what is left."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out third of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~line_quality.held_out(F.col("doc_id")))
    scored = line_quality.score_documents(docs, line_quality.train(docs, labels))
    return scored.select("doc_id", line_quality.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without what surrounds it, and its length in code points."""
    found = main_text.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the passage and its edits."""
    return decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each embedding at a cosine of 0.9 or more, its group, and whether it is kept."""
    links = vector_links.link_vectors(_table(spark, folder, "embeddings"))
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size and digest, and how it was stored."""
    path = fresh_folder(spark, "archives")
    web_archive.write_archives(_table(spark, folder, "pages"), path, date="2024-01-01T00:00:00Z")
    records = web_archive.read_archives(spark, path)
    stored = F.col("type") == "response"

    def page(uri: str) -> Column:
        return F.regexp_extract(uri, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("http_length")).cast("long").alias("payload_bytes"),
        F.when(stored, web_archive.payload_digest(F.col("payload"))).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document as it is and with its personal data masked, counted by way of the edits."""
    docs = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    masks = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                    F.concat(F.lit("<"), s["kind"], F.lit(">")).alias("text")))
    counted = token_counts.recount_tokens(token_counts.count_tokens(docs.select("doc_id", "text", masks.alias("edits"))))
    return counted.select("doc_id", "n_tokens", F.size("edits").cast("long").alias("n_edits"), "n_tokens_edited", "n_chars_encoded")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner product, in steps of 1/64 a component."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", metric_search.whole_numbers(F.col("embedding"), 64).alias("vector"), (F.col("vec_id") % 20 == 0).alias("asks"))
    return metric_search.best_products(vectors, most=20)


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item, the ten documents that match its words best."""
    return ranked_search.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), most=10)
