"""Key-based upsert and schema evolution of a table with a new batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """The table after merging ``batch`` by key.

    A matched key takes the whole batch row (NULLs and lineage included), new
    keys are inserted and other target rows stay. Nothing is deleted and
    recency is not checked: the batch wins even if its data is older.
    The batch must hold unique, non-NULL keys.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    kept = target.join(batch.select(*keys), on=keys, how="left_anti").select(*target.columns)
    return kept.unionByName(batch, allowMissingColumns=True)


def evolve_schema(target: DataFrame, batch: DataFrame, allow_new_columns: bool = True
                  ) -> tuple[DataFrame, DataFrame]:
    """Align a batch with a table whose schema it may extend.

    New batch columns are added to the table as NULL (older rows read NULL);
    table columns missing from the batch are added to it as NULL. A column
    whose type changes is refused up front, as is any new column when
    ``allow_new_columns`` is false.
    """
    t_types = {f.name: f.dataType for f in target.schema}
    b_types = {f.name: f.dataType for f in batch.schema}
    changed = [n for n in t_types if n in b_types and t_types[n] != b_types[n]]
    if changed:
        raise ValueError(f"column types change for {changed}: "
                         f"{[(t_types[n].simpleString(), b_types[n].simpleString()) for n in changed]}")
    added = [n for n in b_types if n not in t_types]
    if added and not allow_new_columns:
        raise ValueError(f"batch adds columns {added}; enable schema evolution to accept them")
    for n in added:
        target = target.withColumn(n, F.lit(None).cast(b_types[n]))
    for n in t_types:
        if n not in b_types:
            batch = batch.withColumn(n, F.lit(None).cast(t_types[n]))
    order = list(target.columns)
    return target.select(*order), batch.select(*order)
