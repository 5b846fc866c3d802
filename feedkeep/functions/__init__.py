"""Column functions: typed parsing of feed text and lineage columns.

Every function returns a built-in Spark ``Column`` (no Python UDFs), so the
expressions stay inside whole-stage codegen. All parses are ``try_*`` forms
and give NULL on bad input under ANSI mode.
"""

from feedkeep.functions.parse import (
    csv_decimal, csv_int, decode_flag, loose_timestamp, strict_timestamp,
    whole_days, written_date,
)
from feedkeep.functions.paths import file_name, path_bucket

__all__ = [
    "csv_decimal", "csv_int", "decode_flag", "loose_timestamp", "strict_timestamp",
    "whole_days", "written_date", "file_name", "path_bucket",
]
