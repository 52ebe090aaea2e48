"""The five validation rules applied to every item before export."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from stockwright.functions.optional import column_or, has_column
from stockwright.functions.text import is_blank
from stockwright.operators.order_terms import UNITS_TO_REVIEW
from stockwright.settings import RunSettings


class ValidationRule(NamedTuple):
    """A rule's flag column name, action on matching rows, and run log message template."""

    name: str
    action: str
    wording: str


RULES = (
    ValidationRule(
        "past_date", "adjusted", "were needed in the past and moved to {minimum_date}"
    ),
    ValidationRule(
        "spot_lead_time",
        "adjusted",
        "had no contract and under {days} days of notice, and moved to {minimum_date}",
    ),
    ValidationRule(
        "nonpositive_qty", "removed", "had a quantity of 0 or less and were removed"
    ),
    ValidationRule("uom_review", "flagged", "have a unit that needs converting"),
    ValidationRule("no_supplier", "flagged", "have no supplier"),
)

FLAGS = tuple(rule.name for rule in RULES)


def _is_missing_value(plan_df: DataFrame, col_name: str) -> Column:
    return has_column(plan_df, col_name) & is_blank(column_or(plan_df, col_name))


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def is_nonpositive(quantity_col: str) -> Column:
    """Check whether a quantity is 0 or less. Null returns false, so the row stays in the audit."""
    return _null_to_false(col(quantity_col) <= 0)


def apply_validation_rules(plan_df: DataFrame, settings: RunSettings) -> DataFrame:
    """Add one flag column per rule and move past or short-notice dates to the minimum date.

    No rows are dropped, so the result can feed both ``drop_nonpositive`` and ``count_warnings``.
    """
    requirement_date = col("final_requirement_date")
    is_past_due = _null_to_false(requirement_date < settings.run_date)
    is_short_notice = (
        ~is_past_due
        & _null_to_false(requirement_date < settings.minimum_date)
        & _is_missing_value(plan_df, "contract_name")
    )
    return plan_df.withColumns(
        {
            "past_date": is_past_due,
            "spot_lead_time": is_short_notice,
            "nonpositive_qty": is_nonpositive("converted_qty"),
            "uom_review": col("uom_conversion_status") == UNITS_TO_REVIEW,
            "no_supplier": _is_missing_value(plan_df, "vendor_number"),
            "final_requirement_date": (
                when(is_past_due | is_short_notice, settings.minimum_date).otherwise(
                    requirement_date
                )
            ),
        }
    )


def drop_nonpositive(flagged_df: DataFrame) -> DataFrame:
    """Drop items with a quantity of 0 or less. Rows flagged only by other rules are kept."""
    return flagged_df.filter(~col("nonpositive_qty"))


def count_warnings(
    flagged_df: DataFrame, settings: RunSettings, *group_cols: str
) -> DataFrame:
    """Return one row per triggered rule with ``rule``, ``action``, ``n_rows`` and ``message``.

    Date adjustments are counted before rows are dropped; flag-only rules count only the remaining
    rows. Counts are grouped by ``group_cols``, if given.
    """
    warnings = []
    for rule in RULES:
        is_violation = col(rule.name)
        n_rows = count_if(
            is_violation & ~col("nonpositive_qty")
            if rule.action == "flagged"
            else is_violation
        )
        message = rule.wording.format(
            minimum_date=settings.minimum_date, days=settings.spot_lead_time_days
        )
        warnings.append(
            struct(
                lit(rule.name).alias("rule"),
                lit(rule.action).alias("action"),
                n_rows.alias("n_rows"),
                concat(n_rows.cast("string"), lit(f" item(s) {message}.")).alias(
                    "message"
                ),
            )
        )
    counts_df = flagged_df.groupBy(*group_cols).agg(array(*warnings).alias("warnings"))
    return counts_df.select(*group_cols, inline("warnings")).filter(col("n_rows") > 0)
