"""Label normalisation: weather, device titles and weekday names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven weather labels the logging app offers, in their canonical form.
WEATHER_LABELS = ("Sunny", "Partly Cloudy", "Cloudy", "Rainy", "Snowy",
                  "Partly Rainy", "Overcast")

# Full English weekday names, Monday first.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
            "Saturday", "Sunday")

_RIGHT_QUOTE = "’"
_BOM = "﻿"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(c: Column | str) -> Column:
    """Drop a byte-order mark at the start of a cell."""
    return F.regexp_replace(_col(c), f"^{_BOM}", "")


def _collapse_spaces(c: Column) -> Column:
    return F.regexp_replace(F.trim(c), " {2,}", " ")


def normalise_weather(c: Column | str) -> Column:
    """Trim, make space runs one space and capitalise each word."""
    return F.initcap(_collapse_spaces(_col(c)))


def normalise_title(c: Column | str) -> Column:
    """Trim, collapse space runs and remove spaces before a right quote, so
    'Ann ’s  Phone ' and 'Ann’s Phone' name the same device."""
    return F.regexp_replace(_collapse_spaces(_col(c)), f" +{_RIGHT_QUOTE}",
                            _RIGHT_QUOTE)


def weekday_name(date_col: Column | str) -> Column:
    """Full English weekday name of a date, NULL for a NULL date."""
    return F.date_format(_col(date_col), "EEEE")


def weekday_label(label: Column | str) -> Column:
    """A worksheet's weekday cell -> full English name.

    Full and three-letter forms are accepted, trimmed and case-blind;
    anything else is NULL.
    """
    text = F.lower(F.trim(_col(label)))
    out = None
    for day in WEEKDAYS:
        cond = text.isin(day.lower(), day[:3].lower())
        out = F.when(cond, F.lit(day)) if out is None else out.when(cond, F.lit(day))
    return out
