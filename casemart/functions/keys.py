"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.rules import KEY_SEPARATOR, NULL_KEY_SENTINEL


def double_text(c: Column | str) -> Column:
    """Shortest round-trip decimal text of a double (``37.7749``).

    Adding 0.0 turns -0.0 into 0.0, matching how equality and DISTINCT treat
    the two zeros, so equal values always hash alike.
    """
    col = F.col(c) if isinstance(c, str) else c
    return (col + F.lit(0.0)).cast("string")


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the values joined with '-', NULL as a sentinel.

    Values are cast to text (pass doubles through ``double_text``); NULLs are
    replaced by a fixed sentinel so that ``concat_ws`` cannot skip them and a
    NULL hashes differently from an empty string.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_SENTINEL))
        for c in cols
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))
