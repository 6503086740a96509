"""Typing of exported text cells.

All parsers are null-safe and never raise under ANSI mode: they use
``try_cast`` / ``try_to_date`` behind strict regular expressions, so a bad
cell becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent numeral with an optional sign, e.g. "7",
# "-0.5", ".5", "6.7e0". Text such as "7d", "1,000", "nan" or "inf" does not
# match, although Spark's own cast would accept some of it.
NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Date layouts found in daily log exports, tried in this order on the
# trimmed text: 3-Mar-26 (two-digit years are 20yy), March 3, 2026, and
# 2026-03-03. ISO text with a time and offset counts by its first ten
# characters, which name the local day.
LOG_DATE_FORMATS = ("d-MMM-yy", "MMMM d, yyyy", "yyyy-MM-dd")
LONG_DATE_FORMAT = "MMMM d, yyyy"

_INFINITY = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text -> double. Only trimmed decimal/exponent numerals parse; the rest,
    NaN and infinities included, is NULL."""
    text = F.trim(_col(c))
    value = text.try_cast("double")
    return F.when(text.rlike(NUMERAL) & (F.abs(value) < F.lit(_INFINITY)), value)


# Shapes of the date layouts above. A layout is only tried on text of its
# shape: a failed parse is far costlier than a regular-expression test.
_SHORT_SHAPE = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$"
_LONG_SHAPE = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_log_date(c: Column | str) -> Column:
    """Text -> date using the daily log layouts; unreadable text is NULL."""
    text = F.trim(_col(c))
    return (F.when(text.rlike(_SHORT_SHAPE), F.try_to_date(text, LOG_DATE_FORMATS[0]))
            .when(text.rlike(_LONG_SHAPE), F.try_to_date(text, LOG_DATE_FORMATS[1]))
            .when(text.rlike(_ISO_SHAPE),
                  F.try_to_date(F.substring(text, 1, 10), LOG_DATE_FORMATS[2])))


def parse_long_date(c: Column | str) -> Column:
    """Text like 'March 3, 2026' (trimmed) -> date, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_LONG_SHAPE), F.try_to_date(text, LONG_DATE_FORMAT))


def parse_yes_no(c: Column | str) -> Column:
    """'Yes' -> true and 'No' -> false, trimmed and case-blind; else NULL."""
    text = F.lower(F.trim(_col(c)))
    return F.when(text == "yes", F.lit(True)).when(text == "no", F.lit(False))


def zero_to_null(c: Column | str) -> Column:
    """A number where 0 means 'not filled in' -> NULL for 0."""
    c = _col(c)
    return F.when(c != 0, c)


def first_text(fragments: Column | str) -> Column:
    """Content of the first rich-text fragment of an array, NULL if empty."""
    return F.get(_col(fragments), 0).getField("text").getField("content")


def mean_where(c: Column | str, where: Column | None = None) -> Column:
    """Mean of non-null values, optionally only of rows where ``where`` holds;
    NULL when there are none."""
    c = _col(c)
    return F.avg(c if where is None else F.when(where, c))


def ordered_mean(sums: Column, counts: Column) -> Column:
    """Mean of values given as a short array of sums and how many values each
    holds, added up in its order, so that the same arrays always give the same
    double and the same text; NULL when they are empty."""
    total = F.aggregate(sums, F.lit(0.0), lambda a, v: a + v)
    return F.when(F.size(sums) > 0, total / F.aggregate(counts, F.lit(0).cast("long"), lambda a, n: a + n))
