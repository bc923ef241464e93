"""Domain constants of the incident warehouse, kept in one place.

These values define what the warehouse computes; changing one changes
results, so every module reads them from here.
"""

from __future__ import annotations

import datetime as _dt

# Resolutions that close an offense; they rank equally and above any other value.
FINALIZED_RESOLUTIONS = ("Cite or Arrest Adult", "Exceptional Adult", "Unfounded")

# The four resolution values the warehouse accepts after dedup.
ACCEPTED_RESOLUTIONS = (
    "Open or Active",
    "Cite or Arrest Adult",
    "Exceptional Adult",
    "Unfounded",
)

# Staging drops lines in this district (incidents outside the city).
OUTSIDE_DISTRICT = "Out of SF"

# Placeholder case number that marks an unknown case; staging drops it.
PLACEHOLDER_CASE_NUMBER = "000000000"

# Calendar dimension: first day and the exclusive end (last day is 2030-12-30).
CALENDAR_START = _dt.date(2015, 1, 1)
CALENDAR_END_EXCLUSIVE = _dt.date(2030, 12, 31)

# Time-of-day buckets as inclusive hour ranges; any other hour is "Night".
TIME_OF_DAY_BUCKETS = (
    ("Morning", 5, 11),
    ("Afternoon", 12, 16),
    ("Evening", 17, 20),
)
NIGHT_BUCKET = "Night"
BUCKET_ORDER = ("Morning", "Afternoon", "Evening", "Night")

# Text that stands in for NULL inside a hashed surrogate key.
NULL_KEY_SENTINEL = "<null>"

# Separator between values inside a hashed surrogate key.
KEY_SEPARATOR = "-"

# Broad group of categories that no rule ranks.
OTHER_GROUP = "Other"

# The reporting mart keeps incidents from this calendar year on.
MART_MIN_YEAR = 2022

# Wall-clock text format of the feed's datetime columns (12-hour clock).
FEED_DATETIME_FORMAT = "yyyy/M/d h:m:s a"

# Default parameters of a rehearsal change batch.
CHANGE_BATCH_CASE_NUMBER = "999999001"
CHANGE_BATCH_CODE = "9999"
CHANGE_BATCH_CATEGORY = "Robbery"
CHANGE_BATCH_FIRST_ROW_ID = 999999001
