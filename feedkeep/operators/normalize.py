"""Typing and normalising feed rows per their dataset spec."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType

from feedkeep.functions.parse import (
    csv_decimal, csv_int, decode_flag, loose_timestamp, strict_timestamp, written_date,
)
from feedkeep.spec import DatasetSpec


def type_text_lines(lines: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Type a table of feed lines held as text the way the CSV reader types a file.

    Columns of ``lines`` that the spec does not type pass through untouched,
    so file and line ids travel along.
    """
    typed = {}
    for f in spec.schema:
        if f.name not in lines.columns:
            continue
        if isinstance(f.dataType, DecimalType):
            typed[f.name] = csv_decimal(f.name, f.dataType.precision, f.dataType.scale)
        elif isinstance(f.dataType, IntegerType):
            typed[f.name] = csv_int(f.name)
        elif not isinstance(f.dataType, StringType):
            typed[f.name] = F.col(f.name).try_cast(f.dataType)
    return lines.withColumns(typed) if typed else lines


def rename_drop(df: DataFrame, renames=(), drops=()) -> DataFrame:
    """Rename columns (``(old, new)`` pairs) and drop others; absent names are ignored."""
    present = {old: new for old, new in renames if old in df.columns}
    if present:
        df = df.withColumnsRenamed(present)
    gone = [c for c in drops if c in df.columns]
    return df.drop(*gone) if gone else df


def project_output(df: DataFrame, columns) -> DataFrame:
    """The published columns in their fixed order (lineage last); absent ones are skipped."""
    return df.select(*[c for c in columns if c in df.columns])


def normalise(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Rename keys, parse the event time, derive the partition date and decode flags.

    Raw text the quarantine needs is kept under ``event_time.raw_as``; columns
    named in ``spec.drops`` are removed. All expressions are built-in.
    """
    df = rename_drop(df, spec.renames)
    et = spec.event_time
    if et is not None:
        raw = F.col(et.source)
        ts = strict_timestamp(raw) if et.style == "strict" else loose_timestamp(raw)
        cols = {}
        if et.raw_as and et.raw_as != et.source:
            cols[et.raw_as] = raw
        cols[et.name] = ts
        if et.date_name:
            cols[et.date_name] = F.to_date(ts) if et.date_from == "time" else written_date(raw)
        # withColumns resolves every expression against the input, so the raw
        # text is captured before the parsed value replaces it.
        df = df.withColumns(cols)
    if spec.flags:
        df = df.withColumns({c: decode_flag(c) for c in spec.flags if c in df.columns})
    return rename_drop(df, drops=spec.drops)
