"""Text cleanup and wall-clock parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.rules import FEED_DATETIME_FORMAT

# Leading or trailing white space of any kind: ASCII controls and blanks plus
# every Unicode separator, so no-break spaces are stripped too.
_EDGE_BLANKS = r"^[\t\n\x0B\f\r\p{Z}]+|[\t\n\x0B\f\r\p{Z}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space, no-break spaces included.

    Spark's ``trim`` only removes ASCII spaces, which would leave feed text
    padded with U+00A0 unmatched. NULL stays NULL; text of blanks becomes ''.
    """
    text = _col(c)
    # Most text begins and ends with a visible ASCII character and needs no search.
    clean = F.substring(text, 1, 1).between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(clean, text).otherwise(F.regexp_replace(text, _EDGE_BLANKS, ""))


def normalize_for_match(c: Column | str) -> Column:
    """Stripped and lower-cased text, the form spelling rules are written in."""
    return F.lower(strip_blanks(c))


def wall_clock_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds between two wall-clock times as a clock without daylight saving shows them.

    ``timestamp_diff`` would go through the session's time zone and lose or
    gain an hour across its clock changes.
    """
    a, b = _col(start), _col(end)
    of_day = lambda c: F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    return F.datediff(F.to_date(b), F.to_date(a)).cast("long") * 86400 + of_day(b) - of_day(a)


def parse_local_timestamp(c: Column | str, fmt: str = FEED_DATETIME_FORMAT) -> Column:
    """Parse 12-hour wall-clock text (``2023/06/14 09:15:00 PM``) without a zone.

    The result is ``timestamp_ntz``, so no session time zone or daylight-saving
    rule can move it. NULL stays NULL. Text that does not parse fails the job
    whatever the ANSI setting, because a silently NULL timestamp would drop or
    misplace offenses downstream.
    """
    text = _col(c)
    # Under ANSI mode the parse raises by itself; otherwise it yields NULL and
    # the fallback raises instead. ``coalesce`` evaluates the parse once.
    failure = F.when(
        text.isNotNull(), F.raise_error(F.concat(F.lit("unparseable feed datetime: "), text))
    ).cast("timestamp_ntz")
    return F.coalesce(F.to_timestamp_ntz(text, F.lit(fmt)), failure)
