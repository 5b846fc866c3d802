"""Lineage columns: source file, ingestion time and the parts of a file URI."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeep.functions.paths import file_name, path_bucket


def tag_source_file(df: DataFrame, name: str = "_source_file") -> DataFrame:
    """Add the URI of each row's file, read from the scan's hidden metadata.

    ``_metadata.file_path`` (unlike ``input_file_name()``) does not block
    predicate pushdown. Must be applied directly on a file scan.
    """
    return df.withColumn(name, F.col("_metadata.file_path"))


def tag_ingestion_time(df: DataFrame, at: _dt.datetime | None = None,
                       name: str = "_ingestion_timestamp_utc") -> DataFrame:
    """Add one ingestion instant for the whole run (``at``, or now in UTC)."""
    if at is None:
        at = _dt.datetime.now(_dt.timezone.utc)
    if at.tzinfo is None:
        at = at.replace(tzinfo=_dt.timezone.utc)
    return df.withColumn(name, F.lit(at).cast("timestamp"))


def split_source_path(df: DataFrame, column: str = "path") -> DataFrame:
    """Add ``source_path``, ``source_bucket`` and ``source_file_name`` from a URI.

    No decoding or case change: underscores in buckets and spaces in paths stay.
    """
    c = F.col(column)
    return df.withColumns({
        "source_path": c,
        "source_bucket": path_bucket(c),
        "source_file_name": file_name(c),
    })
