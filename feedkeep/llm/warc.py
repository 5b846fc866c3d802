"""WARC archives: writing pages, and reading records by their chain.

A reader cannot trust the text ``WARC/1.1``: a payload may hold it. Each
place where it stands is a candidate record whose header says where the next
one must begin. Following these links from the start of a file reaches the
true records and no others; pointer jumping does it in a few steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeep.session import fresh_work_dir

MAGIC = "WARC/1.1\r\n"
#: Records of one file at most.
RECORDS_PER_FILE = 20_000
#: Parts of records that hold the magic text, up to which their list is sent to every task instead of being shuffled.
MAX_BROADCAST = 100_000
_BLANK = "\r\n\r\n"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    min_bytes: int = 0,
) -> None:
    """Write a record per page into gzip archives under ``path``.

    Of the pages with equal payloads of at least ``min_bytes``, the one with
    the smallest id carries the payload and the others revisit it; a smaller
    payload is always written. A null html is empty, a null URL too, and line
    breaks in a URL become spaces. A null id is larger than all others, and of
    pages without ids each carries its payload. Rows that repeat an id and its
    payload are each written. Other columns are ignored.
    """
    text = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]+", " ").alias("url"),
        text.alias("html"),
        F.octet_length(text).alias("bytes"),
        payload_digest(F.encode(text, "UTF-8")).alias("digest"),
    )
    firsts = rows.groupBy("digest").agg(F.min("id").alias("first"))
    revisit = (F.col("bytes") >= min_bytes) & F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(_BLANK)
    )
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.concat(F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        "url",
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), "first", F.lit(">"))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        "digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block"),
        F.lit(_BLANK),
        "block",
    )
    (
        rows.join(firsts, "digest", "left")
        .withColumn("block", F.when(revisit, http).otherwise(F.concat(http, "html")))
        .select(record.alias("value"))
        .write.option("lineSep", _BLANK)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def reachable(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates the chain from the first one reaches.

    ``offsets`` rise; a successor that is no candidate ends the chain.
    """
    n = len(offsets)
    jump = np.searchsorted(offsets, successors)
    jump[(jump >= n) | (offsets[np.minimum(jump, n - 1)] != successors)] = n
    jump = np.append(jump, n)
    reached = np.zeros(n + 1, bool)
    reached[0] = True  # with no candidates, that is the end
    for _ in range(n.bit_length() + 1):
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:n]


def _chain(file: pd.DataFrame) -> pd.DataFrame:
    """For each part of one file: the first part of its true record, and how many that has; none if it is in no record."""
    file = file.sort_values(["split", "row"])
    rows, before, file = file["row"].to_numpy(), file.iloc[0], file.iloc[1:]
    if before["size"] > len(MAGIC):  # something stands before the first record
        file = file.iloc[:0]
    sizes = file["size"].to_numpy()
    offsets = np.cumsum(sizes) - sizes
    successors = offsets + file["record_size"].to_numpy()
    heads = np.flatnonzero(reachable(offsets, successors) & (successors <= sizes.sum()) & (successors > offsets))
    parts = np.searchsorted(offsets, successors[heads]) - heads
    inside = np.repeat(heads - np.cumsum(parts) + parts, parts) + np.arange(parts.sum())
    record, n_parts = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    record[inside + 1], n_parts[inside + 1] = np.repeat(rows[heads + 1], parts), np.repeat(parts, parts)
    return pd.DataFrame({"row": rows, "record": record, "parts": n_parts})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per true record of the archives under ``path``, whole or compressed.

    Returns ``record_type``, ``record_id``, ``target_uri``, ``refers_to``,
    ``payload_digest`` (as the record states it), ``http_length`` (the length
    that its HTTP header states, null without one) and ``payload`` (binary,
    what follows the HTTP header). Text before a file's first record is
    refused; a file's records end where its chain breaks, as after a cut. An
    empty folder of archives gives no rows.
    """
    text = spark.read.option("lineSep", MAGIC).text(path)
    # How Spark splits files can change from read to read, and numbers with it: the parts are stored with theirs.
    stored = fresh_work_dir(spark, "warc-parts")
    text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    ).write.option("compression", "zstd").parquet(stored)
    parts = spark.read.schema("file string, split long, row long, value string").parquet(stored)
    head = F.substring_index("value", _BLANK, 1)
    length = lambda header: F.regexp_extract(header, r"(?i)(?:^|\r\n)content-length:[ \t]*(\d{1,18})", 1).try_cast("long")
    # What precedes a file's first record is one empty part; every later part follows the magic text.
    head_size = F.octet_length(head).cast("long") + 2 * len(_BLANK) + len(MAGIC)
    links = parts.select(
        "file",
        "split",
        "row",
        (F.octet_length("value").cast("long") + len(MAGIC)).alias("size"),
        F.coalesce(head_size + length(head), F.lit(0)).alias("record_size"),
    )
    chain = links.groupBy("file").applyInPandas(_chain, "row long, record long, parts long").where("parts <> 1").checkpoint()
    # Nearly every part is a record. The others, those of records that hold the magic text, are put together or left out.
    few = chain.limit(MAX_BROADCAST + 1).count() <= MAX_BROADCAST
    chain = F.broadcast(chain) if few else chain
    several = parts.join(chain.where("parts > 1"), "row").groupBy("record").agg(F.sort_array(F.collect_list(F.struct("split", "row", "value"))).alias("texts"))
    whole = parts.join(chain, "row", "left_anti").select("value").union(several.select(F.array_join("texts.value", MAGIC)))
    field = lambda name: F.nullif(F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1), F.lit(""))
    start = F.octet_length(head) + len(_BLANK) + 1
    block = F.substring(F.col("value").cast("binary"), start, length(head).cast("int"))
    found = whole.select(
        field("warc-type").alias("record_type"),
        field("warc-record-id").alias("record_id"),
        field("warc-target-uri").alias("target_uri"),
        field("warc-refers-to").alias("refers_to"),
        field("warc-payload-digest").alias("payload_digest"),
        block.alias("block"),
    )
    http = F.substring_index(F.col("block").cast("string"), _BLANK, 1)
    return found.withColumns(
        {"http_length": length(http), "payload": F.substring("block", F.octet_length(http) + len(_BLANK) + 1, F.octet_length("block"))}
    ).drop("block")


def payload_report(records: DataFrame) -> DataFrame:
    """Per record: its page id (null without one), and size and digest of its payload.

    A response's are measured; a revisit has no payload, but states both.
    """
    page = lambda name: F.regexp_extract(name, "^<urn:page:(.*)>$", 1).try_cast("long")
    revisit = F.col("record_type") == "revisit"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("http_length")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(payload_digest(F.col("payload"))).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
