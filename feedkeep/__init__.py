"""feedkeep: turn raw CSV feeds into clean, keyed, queryable tables with Spark.

A declarative :class:`~feedkeep.spec.DatasetSpec` drives composable DataFrame
operators that type and validate rows, quarantine bad ones with a reason,
remove duplicates per key, record lineage, and merge, append or overwrite into
partitioned Parquet tables, in batches or as files arrive through Structured
Streaming. Analytical jobs over the cleaned feeds live in :mod:`feedkeep.plans`
and are exposed as ``(spark, tables_dir)`` functions in :mod:`feedkeep.jobs`.

Importing the package starts no Spark session.
"""

from feedkeep.spec import DatasetSpec, ORDERS, ORDER_ITEMS, PRODUCTS, spec_for

__all__ = ["DatasetSpec", "ORDERS", "ORDER_ITEMS", "PRODUCTS", "spec_for"]
