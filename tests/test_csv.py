"""CSV files round-trip every value, including awkward text."""

from __future__ import annotations

from compare import normalize

from casemart.schemas import FEED_COLUMNS, FEED_SCHEMA
from casemart.sources.csv import read_csv_typed, write_csv
from casemart.sources.store import run_folder

# Made-up lines for the test: padding, no-break spaces, quotes, commas,
# backslashes, line breaks, empty text next to NULL, leading zeros.
AWKWARD = [
    "  padded  ", " nbsp ", 'say "hi"', "a,b", "back\\slash", "back\\", "line\nbreak", "crlf\r\nx",
    "", None, "06372", "000000000", "#not a comment", '"', "ünïcødé ≥ 2nd",
]


def test_awkward_text_round_trips(spark):
    rows = []
    for i, text in enumerate(AWKWARD):
        rows.append((i, text, text, i, text, text, i % 2 == 0 or None, text, text, text, text, text, text, text,
                     text, 37.7749 + i * 1e-6, -122.4194 - i * 1e-7, text))
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    path = f"{run_folder(spark, 'test-csv')}/out"
    write_csv(df, path)
    back = read_csv_typed(spark, path, FEED_SCHEMA)
    assert back.columns == list(FEED_COLUMNS)
    assert normalize([tuple(r) for r in back.collect()], 17) == normalize([tuple(r) for r in df.collect()], 17)


def test_columns_bind_by_header_name(spark):
    df = spark.createDataFrame(
        [(1, "x")], "row_id bigint, incident_datetime string"
    ).select("incident_datetime", "row_id")
    path = f"{run_folder(spark, 'test-csv-order')}/out"
    write_csv(df, path)
    from pyspark.sql import types as T

    schema = T.StructType([FEED_SCHEMA["row_id"], FEED_SCHEMA["incident_datetime"]])
    assert [tuple(r) for r in read_csv_typed(spark, path, schema).collect()] == [(1, "x")]


def test_written_files_are_bounded_and_keep_their_order(spark):
    from pyspark.sql import functions as F

    df = spark.range(2500).select(F.col("id").alias("row_id")).coalesce(1)
    path = f"{run_folder(spark, 'test-csv-files')}/out"
    write_csv(df, path, rows_per_file=2)
    text = spark.read.option("header", "true").csv(path).groupBy(F.input_file_name()).count()
    assert text.agg(F.max("count"), F.count("*")).first() == (2, 1250)
    back = read_csv_typed(spark, path, df.schema, in_file_order=True)
    assert [r["row_id"] for r in back.collect()] == list(range(2500))


def test_published_csv_headers_map_to_feed_columns(spark, tmp_path):
    from casemart.sources.feed import read_feed_csv

    # Made-up CSV in the published layout: spaced headers, other order, an extra column.
    path = tmp_path / "feed.csv"
    path.write_text(
        "Incident Datetime,Row ID,Incident ID,Incident Number,Report Type Description,Filed Online,"
        "Incident Code,Incident Category,Incident Subcategory,Incident Description,Resolution,Intersection,"
        "Police District,Analysis Neighborhood,Latitude,Longitude,data_loaded_at,Report Datetime,Supervisor District\n"
        '2023/06/14 09:15:00 AM,100000106372,1000001,000000000,Initial,,06372,"  Larceny, Theft ",,"line\nbreak",'
        'Open or Active,A ST \\ B ST,North,Harbor,37.7749,-122.4194,2023/06/15 08:00:00 AM,2023/06/14 10:00:00 AM,3\n',
        encoding="utf-8",
    )
    row = read_feed_csv(spark, str(path)).collect()[0]
    assert row["row_id"] == 100000106372 and row["incident_id"] == 1000001
    assert row["incident_number"] == "000000000" and row["incident_code"] == "06372"
    assert row["incident_category"] == "  Larceny, Theft " and row["incident_subcategory"] is None
    assert row["incident_description"] == "line\nbreak" and row["report_type"] == "Initial"
    assert row["latitude"] == 37.7749 and row["report_datetime"] == "2023/06/14 10:00:00 AM"


def test_feed_files_may_order_their_columns_differently(spark):
    import pytest

    from casemart.sources.feed import read_feed_csv

    # A made-up line for the test, with every text in every text column.
    rows = [(i, t, t, i, t, t, None, t, t, t, t, t, t, t, t, 37.5, -122.5, t) for i, t in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    path = f"{run_folder(spark, 'test-csv-layouts')}/feed files"
    write_csv(df.where("row_id < 7"), f"{path}/a")
    write_csv(df.where("row_id >= 7").select(*reversed(df.columns)).selectExpr("1 AS other", "*"), f"{path}/b")
    got = read_feed_csv(spark, f"{path}/*")
    assert normalize([tuple(r) for r in got.collect()], 17) == normalize(rows, 17)
    write_csv(df.drop("resolution"), f"{path}/c")
    with pytest.raises(ValueError, match="resolution"):
        read_feed_csv(spark, f"{path}/*")
