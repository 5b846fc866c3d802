"""Small DataFrame helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(id_col: str, text_col: str) -> Column:
    """A key that a row keeps from scan to scan; rows equal in id and text share it."""
    return F.xxhash64(F.col(id_col), F.col(text_col).cast("string"))


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that the table doesn't have yet: the wanted one, with more underscores if needed."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
