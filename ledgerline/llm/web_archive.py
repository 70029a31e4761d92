"""Web archives (WARC 1.0): writing pages, and reading records back safely.

Archives are cut at every occurrence of the record mark, wherever tasks start to
read. A payload may hold the mark too, so each candidate names the offset at
which its successor should start, and pointer jumping from the start of the file
keeps only the candidates on that chain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.sizing import broadcast_if_bounded
from ledgerline.session import fresh_folder

MARK = "WARC/1.0\r\n"
_GAP = "\r\n\r\n"
# Page numbers or places in files that may be broadcast.
BROADCAST_ROWS = 1_000_000


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: ten hexadecimal digits give eight characters."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Writes a record for each page (page_id, url, html) into gzipped archives below ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest page_id is stored as a response; the others become revisits
    that refer to it. A null page is an empty one, a null page_id a response
    that nothing refers to. ``date`` is the time of capture.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ").alias("url"),
                         payload.alias("payload"), payload_digest(payload.cast("binary")).alias("digest"))
    large = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", "digest")
    originals = large.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits = large.join(originals, "digest").where("page_id <> original").distinct()
    records = pages.join(broadcast_if_bounded(revisits, BROADCAST_ROWS), ["page_id", "digest"], "left")

    def page(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))

    again = F.col("original").isNotNull()
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      F.octet_length("payload").cast("string"), F.lit(_GAP), F.when(again, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(MARK + "WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), page(F.col("page_id")), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(again, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
                                     "\r\nWARC-Refers-To: "), page(F.col("original")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("answer").cast("string"), F.lit(_GAP), F.col("answer"))
    (records.withColumn("answer", answer).select(record.alias("value"))
     .write.option("lineSep", _GAP).option("compression", "gzip").text(path))


def _head_bytes(text: Column) -> Column:
    return F.octet_length(F.substring_index(text, _GAP, 1))


def _field(head: Column, name: str) -> Column:
    found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t\r]*$", 1)
    return F.when(found != "", found)


def on_chain(starts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates follow from the first one, by pointer jumping.

    ``starts`` are the candidates' offsets, rising; ``successors`` the offsets
    at which they say the next record starts.
    """
    end = len(starts)
    jump = np.append(np.searchsorted(starts, successors), end)
    jump[:end] = np.where((jump[:end] < end) & (starts[np.minimum(jump[:end], end - 1)] == successors), jump[:end], end)
    reached = np.zeros(end + 1, dtype=bool)
    reached[0] = True
    # After n rounds everything within 2**n records is marked.
    for _ in range(end.bit_length() + 1):
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:end]


def _exceptions(part: pd.DataFrame) -> pd.DataFrame:
    """Pieces of one file that are not a whole record: with the record they belong to, or none."""
    part = part.sort_values(["block", "row"], ignore_index=True)
    ends = np.cumsum(part["size"].to_numpy() + len(MARK))
    # The first piece lies before the first mark; offsets are those of the marks.
    part, starts = part.iloc[1:], ends[:-1] - len(MARK)
    if not len(part):
        return pd.DataFrame({"file": [], "row": [], "record": []})
    length = part["length"].to_numpy()
    heads = on_chain(starts, starts + len(MARK) + length)
    record = np.maximum.accumulate(np.where(heads, np.arange(len(part)), 0))
    inside = starts < (starts + len(MARK) + length)[record]
    whole = heads & (length == part["size"].to_numpy())
    rows = part["row"].to_numpy()
    # What follows a broken end of the chain belongs to no record; a cut-off last record is none either.
    complete = (starts + len(MARK) + length)[record] <= ends[-1] - len(MARK)
    return pd.DataFrame({"file": part["file"], "row": rows,
                         "record": pd.array(np.where(inside & complete, rows[record], -1), "Int64")})[~whole]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record: type, record_id, target_uri, refers_to, digest, http_length, payload (binary).

    Payloads are those of the HTTP answer inside; a revisit has none, but its
    http_length tells the original's. Reading a file ends where its chain of
    records breaks. Offsets take 16 bytes a record in the task that follows the
    chain of one file.
    """
    head = F.substring_index("value", _GAP, 1)
    pieces = spark.read.option("lineSep", MARK).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.octet_length("value").cast("long").alias("size"),
        (_head_bytes(F.col("value")) + 2 * len(_GAP) + F.coalesce(_field(head, "Content-Length").try_cast("long"), F.lit(-1)))
        .cast("long").alias("length"), "value")
    # Written once, so that the pieces keep their numbers.
    folder = fresh_folder(spark, "archive-pieces")
    pieces.write.parquet(folder)
    pieces = spark.read.parquet(folder)
    odd = pieces.select("file", "block", "row", "size", "length").groupBy("file").applyInPandas(
        _exceptions, "file string, row long, record long")
    firsts = pieces.groupBy("file").agg(F.min(F.struct("block", "row")).alias("first")).select(
        "file", F.col("first.row").alias("row"), F.lit(-1).cast("long").alias("record"))
    odd = broadcast_if_bounded(odd.unionByName(firsts), BROADCAST_ROWS)
    whole = pieces.join(odd, ["file", "row"], "left_anti").select("value")
    parts = pieces.join(odd.where("record >= 0"), ["file", "row"]).groupBy("file", "record").agg(
        F.sort_array(F.collect_list(F.struct("block", "row", "value"))).alias("parts"))
    joined = parts.select(F.array_join(F.col("parts.value"), MARK).alias("value"))
    body = F.substr(F.col("value"), F.length(head) + len(_GAP) + 1)
    records = whole.unionByName(joined).select(head.alias("head"), body.alias("body")).withColumn(
        "http", F.substring_index("body", _GAP, 1))
    payload = F.substr(F.col("body"), F.length("http") + len(_GAP) + 1)
    payload = F.substr(payload, F.lit(1), F.length(payload) - len(_GAP)).cast("binary")
    return records.select(
        _field(F.col("head"), "WARC-Type").alias("type"), _field(F.col("head"), "WARC-Record-ID").alias("record_id"),
        _field(F.col("head"), "WARC-Target-URI").alias("target_uri"), _field(F.col("head"), "WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(_field(F.col("head"), "WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
        _field(F.col("http"), "Content-Length").try_cast("long").alias("http_length"), payload.alias("payload"))
