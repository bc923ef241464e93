"""Time differences follow the wall clock, whatever the session's time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from casemart.functions.text import wall_clock_seconds


@pytest.fixture
def los_angeles(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hour_lost_to_daylight_saving_counts(spark, los_angeles):
    df = spark.sql("SELECT timestamp_ntz'2023-03-12 02:30:00' AS a, timestamp_ntz'2023-03-12 04:00:00' AS b")
    assert df.select(wall_clock_seconds("a", "b")).first()[0] == 5400
    assert df.select(wall_clock_seconds("b", "a")).first()[0] == -5400
