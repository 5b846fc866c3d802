"""Sinks: keyed Parquet tables, the CSV quarantine and catalog entries."""

from feedkeep.sinks.tables import (
    create_table, register_table, write_append, write_merge, write_overwrite, write_rejects,
)

__all__ = ["create_table", "register_table", "write_append", "write_merge",
           "write_overwrite", "write_rejects"]
