"""Case-insensitive text predicates.

Names in the wholesale data vary in case and carry stray trailing spaces, and
business users expect ``'Air Freight'`` to match ``'air freight  '``.  Text
comparisons therefore lower-case both sides (Unicode rules), and equality and
list membership also ignore trailing spaces.  Parameters are literal text:
``%`` and ``_`` have no special meaning.  Lower-casing the literal is done by
Spark too, so both sides follow the same Unicode rules, and Catalyst folds it
to a constant.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(col: Column | str) -> Column:
    """Lower-cased text without trailing spaces, the form used for equality."""
    return F.lower(F.rtrim(_col(col)))


def text_equals(col: Column | str, text: str) -> Column:
    """True where ``col`` equals ``text`` ignoring case and trailing spaces."""
    return folded(col) == folded(F.lit(text))


def text_in(col: Column | str, values: Iterable[str]) -> Column:
    """True where ``col`` equals one of ``values`` ignoring case and trailing spaces."""
    return folded(col).isin([folded(F.lit(v)) for v in values])


def text_contains(col: Column | str, text: str) -> Column:
    """True where ``col`` contains ``text`` anywhere, ignoring case."""
    return F.lower(_col(col)).contains(F.lower(F.lit(text)))


def text_starts_with(col: Column | str, prefix: str) -> Column:
    """True where ``col`` starts with ``prefix``, ignoring case."""
    return F.lower(_col(col)).startswith(F.lower(F.lit(prefix)))


def leading_chars_equal(col: Column | str, length: int, text: str) -> Column:
    """True where the first ``length`` characters of ``col`` equal ``text``
    ignoring case and trailing spaces."""
    return folded(F.left(_col(col), F.lit(length))) == folded(F.lit(text))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
