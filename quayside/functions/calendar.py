"""Calendar labels for business dates.

Reports label dates the way the sales office reads them: ``dd.MM.yyyy`` text,
the English month name, the quarter, and the third of the year (four-month
planning periods: January–April, May–August, September–December).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MONTH_YEAR = "dd.MM.yyyy"


def dmy_text(date: Column | str) -> Column:
    """The date as ``dd.MM.yyyy`` with zero padding."""
    return F.date_format(_col(date), DAY_MONTH_YEAR)


def month_name(date: Column | str) -> Column:
    """The English full month name, e.g. ``'January'``."""
    return F.date_format(_col(date), "MMMM")


def quarter(date: Column | str) -> Column:
    return F.quarter(_col(date))


def year_third(date: Column | str) -> Column:
    """1 for months 1–4, 2 for 5–8, otherwise 3; a NULL date also gives 3."""
    m = F.month(_col(date))
    return F.when(m <= 4, F.lit(1)).when(m.between(5, 8), F.lit(2)).otherwise(F.lit(3))


def month_start(date: Column | str) -> Column:
    """The first day of the date's month."""
    return F.trunc(_col(date), "month")


def month_start_text(date: Column | str) -> Column:
    """The first day of the month as ``01.MM.yyyy``."""
    return dmy_text(month_start(date))


def year_month_text(date: Column | str) -> Column:
    """The month as ``yyyy-MM``."""
    return F.date_format(_col(date), "yyyy-MM")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
