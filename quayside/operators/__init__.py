"""Reusable relational operators built from Spark's own plans."""

from quayside.operators.entries import distinct_entries
from quayside.operators.ranking import in_order, page, top_n, top_n_per_group
from quayside.operators.reshape import pivot_count, unpivot_values
from quayside.operators.rollup import calendar_groups, calendar_rollup, year_month_order

__all__ = ["distinct_entries", "in_order", "page", "top_n", "top_n_per_group", "pivot_count",
           "unpivot_values", "calendar_groups", "calendar_rollup", "year_month_order"]
