"""Composable DataFrame operators. Each takes and returns DataFrames and
knows nothing about a particular feed beyond the column names it is given."""

from feedkeep.operators.normalize import normalise, project_output, rename_drop, type_text_lines
from feedkeep.operators.validate import (
    Rule, check_range, check_required, check_timestamp, check_types, flag_rules,
    rejection_reason, rules_for, split_valid,
)
from feedkeep.operators.dedup import keep_latest
from feedkeep.operators.lineage import split_source_path, tag_ingestion_time, tag_source_file
from feedkeep.operators.metrics import batch_metrics
from feedkeep.operators.merge import evolve_schema, upsert

__all__ = [
    "normalise", "project_output", "rename_drop", "type_text_lines", "Rule", "check_range", "check_required",
    "check_timestamp", "check_types", "flag_rules", "rejection_reason", "rules_for",
    "split_valid", "keep_latest", "split_source_path", "tag_ingestion_time",
    "tag_source_file", "batch_metrics", "evolve_schema", "upsert",
]
