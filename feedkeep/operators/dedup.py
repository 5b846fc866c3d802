"""Keep one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys, order_by: list[Column]) -> DataFrame:
    """One row per key: the first row under ``order_by`` (e.g. latest time first).

    Planned as ``row_number() == 1``, which Spark runs as a partial
    ``WindowGroupLimit`` before the shuffle and a final one after, so a hot key
    is cut down to one row per input partition before it moves.
    NULL keys form one group, like any other value.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rn = "_keep_rank"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)
