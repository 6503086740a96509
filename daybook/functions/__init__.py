"""Column expressions shared by every job: parsing, labels and formatting."""

from daybook.functions.parsing import (
    first_text,
    parse_log_date,
    parse_long_date,
    parse_number,
    parse_yes_no,
    mean_where,
    ordered_mean,
    zero_to_null,
)
from daybook.functions.labels import (
    WEATHER_LABELS,
    WEEKDAYS,
    normalise_title,
    normalise_weather,
    strip_bom,
    weekday_label,
    weekday_name,
)

__all__ = [
    "WEATHER_LABELS", "WEEKDAYS", "mean_where", "ordered_mean", "first_text",
    "normalise_title", "normalise_weather", "parse_log_date", "parse_long_date",
    "parse_number", "parse_yes_no", "strip_bom",
    "weekday_label", "weekday_name", "zero_to_null",
]
