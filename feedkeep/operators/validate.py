"""Row rules, the valid/rejected split and the rejection reason.

A rule is a name plus a boolean column that is true when the row violates it
and never NULL.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from feedkeep.spec import DEFAULT_REJECTION_REASON, DatasetSpec

log = logging.getLogger(__name__)

BAD = "_bad"


@dataclass(frozen=True)
class Rule:
    name: str
    violated: Column


def check_required(df: DataFrame, columns) -> list[Rule]:
    """One rule per required column: violated when the value is NULL.

    Blank or padded text is present. A column missing from ``df`` is skipped
    with a warning rather than failing the load.
    """
    rules = []
    for c in columns:
        if c in df.columns:
            rules.append(Rule(c, F.col(c).isNull()))
        else:
            log.warning("required column %r not in %s; skipping its check", c, df.columns)
    return rules


def check_timestamp(column: str) -> Rule:
    """Violated when the timestamp is NULL after conversion (missing or unparsable)."""
    return Rule(column, F.col(column).isNull())


def check_types(types: dict[str, DataType | Column]) -> list[Rule]:
    """Violated when a present text value does not convert to its declared type.

    ``types`` maps a text column to a Spark type (checked with ``try_cast``) or to
    a ready parsed Column. NULL is never a type error.
    """
    rules = []
    for name, t in types.items():
        parsed = t if isinstance(t, Column) else F.col(name).try_cast(t)
        rules.append(Rule(name, F.col(name).isNotNull() & parsed.isNull()))
    return rules


def check_range(column: str, lo=None, hi=None) -> Rule:
    """Violated when a non-NULL value lies outside the inclusive bounds ``[lo, hi]``.

    Apply it to a typed column (after parsing); comparing raw text with
    numbers would make Spark cast the text and fail on bad values.
    """
    c = F.col(column)
    out = F.lit(False)
    if lo is not None:
        out = out | (c < F.lit(lo))
    if hi is not None:
        out = out | (c > F.lit(hi))
    return Rule(column, F.coalesce(out, F.lit(False)))


def rules_for(df: DataFrame, spec: DatasetSpec, extra: list[Rule] | None = None) -> list[Rule]:
    """The spec's rules: required columns, then the event time, then ``extra``."""
    rules = check_required(df, spec.required)
    et = spec.event_time
    if et is not None and et.name not in spec.required and et.name in df.columns:
        rules.append(check_timestamp(et.name))
    return rules + list(extra or [])


def flag_rules(df: DataFrame, rules: list[Rule], flag: str = BAD) -> DataFrame:
    """Add one boolean column, true when any rule is violated (false with no rules)."""
    bad = F.lit(False)
    for r in rules:
        bad = bad | F.coalesce(r.violated, F.lit(False))
    return df.withColumn(flag, bad)


def split_valid(flagged: DataFrame, flag: str = BAD) -> tuple[DataFrame, DataFrame]:
    """Send every flagged row to exactly one side: (valid, rejected)."""
    return flagged.filter(~F.col(flag)), flagged.filter(F.col(flag))


def rejection_reason(rules: list[Rule], text: str | None = DEFAULT_REJECTION_REASON) -> Column:
    """Label for a rejected row: ``text`` if given, else the failed rules joined by ';'."""
    if text is not None:
        return F.lit(text)
    return F.concat_ws(";", *[F.when(r.violated, F.lit(r.name)) for r in rules])
