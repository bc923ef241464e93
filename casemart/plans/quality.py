"""The warehouse's 25 data checks.

Staging: report id and code present, report id plus code unique. Latest:
resolution present and accepted, case number plus code unique. Every
dimension key present and unique. Fact: both natural keys and six foreign
keys present, case number plus code unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from casemart.operators.checks import (
    check_accepted_values,
    check_not_null,
    check_report,
    check_unique,
    check_unique_combination,
)
from casemart.rules import ACCEPTED_RESOLUTIONS
from casemart.schemas import OFFENSE_KEY

FACT_NOT_NULL = (
    "incident_number",
    "incident_code",
    "offense_id",
    "incident_date_id",
    "incident_time_id",
    "report_date_id",
    "report_time_id",
    "geo_id",
)

DIMENSION_KEYS = (
    ("dim_date", "date_id"),
    ("dim_time", "time_id"),
    ("dim_geo", "geo_id"),
    ("dim_offense", "offense_id"),
    ("dim_resolution", "resolution_id"),
)


def staging_checks(staged: DataFrame) -> list[DataFrame]:
    return [
        check_not_null(staged, "staging", ["incident_id", "incident_code"]),
        check_unique_combination(staged, "staging", ["incident_id", "incident_code"]),
    ]


def validate_staging(staged: DataFrame) -> DataFrame:
    """The three staging checks as ``(relation, check, columns, failures, passed)``."""
    return check_report(staging_checks(staged))


def latest_checks(latest: DataFrame) -> list[DataFrame]:
    return [
        check_not_null(latest, "latest", ["resolution"]),
        check_accepted_values(latest, "latest", "resolution", ACCEPTED_RESOLUTIONS),
        check_unique_combination(latest, "latest", list(OFFENSE_KEY)),
    ]


def dimension_checks(dims: dict[str, DataFrame]) -> list[DataFrame]:
    parts: list[DataFrame] = []
    for name, key in DIMENSION_KEYS:
        parts.append(check_not_null(dims[name], name, [key]))
        parts.append(check_unique(dims[name], name, key))
    return parts


def fact_checks(fact: DataFrame) -> list[DataFrame]:
    return [
        check_not_null(fact, "fact", list(FACT_NOT_NULL)),
        check_unique_combination(fact, "fact", list(OFFENSE_KEY)),
    ]


def warehouse_checks(
    staged: DataFrame, latest: DataFrame, dims: dict[str, DataFrame], fact: DataFrame
) -> DataFrame:
    """All 25 checks of one build, one row each."""
    return check_report(staging_checks(staged) + latest_checks(latest) + dimension_checks(dims) + fact_checks(fact))
