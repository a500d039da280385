"""Table operators: lazy ``DataFrame -> DataFrame`` steps that compose with
``DataFrame.transform``. None of them collects table-sized data."""

from workforce.operators.cleaning import (
    clean_rows,
    dedupe_rows,
    drop_incomplete,
    is_complete,
    missing_columns,
    quarantine_incomplete,
)
from workforce.operators.form import (
    category_violations,
    check_categories,
    check_ranges,
    fill_defaults,
    range_violations,
    split_valid,
    validate,
    violations,
)
from workforce.operators.profile import profile_columns
from workforce.operators.quality import (
    conflicting_rows,
    duplicate_report,
    duplicate_summary,
    keys_without_match,
    orphan_absences,
)
from workforce.operators.ranking import equal_groups, ordered_positions, running_totals, top_k_per_group
from workforce.operators.settled import settled_employees

__all__ = [
    "category_violations", "check_categories", "check_ranges", "clean_rows", "conflicting_rows",
    "dedupe_rows", "drop_incomplete", "duplicate_report", "duplicate_summary",
     "equal_groups", "fill_defaults", "is_complete",
    "keys_without_match", "missing_columns", "ordered_positions", "orphan_absences",
    "profile_columns", "quarantine_incomplete", "range_violations", "running_totals",
    "settled_employees", "split_valid", "top_k_per_group", "validate", "violations",
]
