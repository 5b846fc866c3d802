"""Batch counts of a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeep.operators.validate import BAD


def batch_metrics(flagged: DataFrame, keys, flag: str = BAD) -> DataFrame:
    """One row: rows_read, rows_rejected, rows_valid, duplicates_removed, rows_kept.

    ``rows_kept`` counts distinct keys among valid rows, so the two laws
    ``read = valid + rejected`` and ``valid = kept + duplicates_removed`` hold.
    A single aggregate: one pass, partial counts before the shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    valid = ~F.col(flag)
    key = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    return (flagged.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col(flag)).alias("rows_rejected"),
        F.count_if(valid).alias("rows_valid"),
        F.count_distinct(F.when(valid, key)).alias("_kept_non_null"),
        F.max(F.when(valid, F.coalesce(*[F.col(k).isNull() for k in keys]))).alias("_null_key"),
    ).select(
        "rows_read", "rows_rejected", "rows_valid",
        (F.col("rows_valid") - F.col("_kept_non_null")
         - F.coalesce(F.col("_null_key").cast("long"), F.lit(0))).alias("duplicates_removed"),
        (F.col("_kept_non_null") + F.coalesce(F.col("_null_key").cast("long"), F.lit(0))).alias("rows_kept"),
    ))
