"""CSV scans of landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedkeep.operators.lineage import tag_source_file

# Reader options that keep text byte for byte: no trimming, an empty field is
# NULL, and a quote inside a quoted field is written twice (RFC 4180).
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "false",
}


def csv_scan(spark: SparkSession, path: str | list[str], schema: StructType,
             source_file: str | None = "_source_file", header: bool = True) -> DataFrame:
    """Read a file, folder or glob of CSV files with a fixed schema.

    Fields bind by position (header names are not checked); the header line is
    skipped, short lines are padded with NULL and extra fields dropped, and a
    malformed field becomes NULL without dropping its line. A path that
    matches nothing fails; an empty folder reads as zero rows. With
    ``source_file`` set, each row carries its file's URI in that column.
    With ``header=False`` header lines come through as rows (to inspect them).
    Files stay splittable (no multi-line records), so large files are read
    in parallel.
    """
    df = (spark.read.schema(schema).options(**CSV_READ_OPTIONS)
          .option("header", str(header).lower()).csv(path))
    return tag_source_file(df, source_file) if source_file else df


def csv_infer_schema(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV taking names from the header and types from the data.

    Opt-in only: inference reads ``007`` as an integer and ``1.50`` as a
    double, which damages keys and money, and costs an extra pass.
    """
    return (spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true")
            .option("enforceSchema", "false").csv(path))
