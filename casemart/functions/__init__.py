"""Column expressions used throughout the warehouse.

Every function takes and returns ``pyspark.sql.Column`` objects built from
Spark's own functions, so they stay inside whole-stage code generation.
"""

from casemart.functions.calendar import (
    date_key,
    date_key_in_calendar,
    day_number,
    hour_key,
    is_weekend,
    month_name,
    quarter_label,
    week_ending,
    week_ending_label,
    weekday_name,
)
from casemart.functions.keys import double_text, surrogate_key
from casemart.functions.status import is_finalized, is_accepted_resolution, time_of_day_bucket
from casemart.functions.text import normalize_for_match, parse_local_timestamp, strip_blanks

__all__ = [
    "date_key",
    "date_key_in_calendar",
    "day_number",
    "double_text",
    "hour_key",
    "is_accepted_resolution",
    "is_finalized",
    "is_weekend",
    "month_name",
    "normalize_for_match",
    "parse_local_timestamp",
    "quarter_label",
    "strip_blanks",
    "surrogate_key",
    "time_of_day_bucket",
    "week_ending",
    "week_ending_label",
    "weekday_name",
]
