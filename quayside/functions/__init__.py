"""Column expressions shared by the reports: text matching, calendar labels, money."""

from quayside.functions.calendar import (dmy_text, month_name, month_start, month_start_text,
                                         quarter, year_month_text, year_third)
from quayside.functions.money import exact_mean, line_amount, ratio
from quayside.functions.text import (folded, leading_chars_equal, text_contains, text_equals,
                                     text_in, text_starts_with)

__all__ = [
    "dmy_text", "month_name", "month_start", "month_start_text", "quarter", "year_month_text",
    "year_third", "exact_mean", "line_amount", "ratio", "folded", "leading_chars_equal",
    "text_contains", "text_equals", "text_in", "text_starts_with",
]
