"""Headed CSV files that round-trip every value.

Spark's CSV defaults lose data: the writer trims blanks, and the reader
turns an empty string into NULL and splits quoted line breaks. The options
here keep blanks, quote empty strings as ``""`` and write NULL as an empty
unquoted field; the reader maps only that unquoted empty field to NULL. A
text value consisting of exactly one NUL character would read back as NULL;
feed text never holds one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
}


#: Lines of a written file. A file is read whole by one task, so files must not grow with the table.
ROWS_PER_FILE = 200_000


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as headed CSV part files; a sorted ``df`` stays sorted across files."""
    df.write.mode("errorifexists").options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv_text(spark: SparkSession, path: str | list[str], line_breaks: bool = True) -> DataFrame:
    """Read headed CSV with every column as text, named by the header.

    Files are read whole (``multiLine``), which keeps quoted line breaks inside
    their value. Pass ``line_breaks=False`` for files without such breaks, so
    that many tasks share a large file. ``_file`` and ``_pos`` record each
    row's file name and its position in reading order, so callers can restore
    file order. All files must have one header.
    """
    df = spark.read.options(**_READ_OPTIONS | {"multiLine": line_breaks}).csv(path)
    return df.withColumn("_file", F.col("_metadata.file_name")).withColumn(
        "_pos", F.monotonically_increasing_id()
    )


def cast_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by header name and cast the text to its types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"CSV lacks columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, in_file_order: bool = False) -> DataFrame:
    """Read headed CSV back to typed columns, optionally in file order.

    Each file is read whole by one task in its own order, so sorting by the
    two numbers in a part file's name, of the task and of its files, and then
    by reading position restores the written order. Names don't sort so:
    beyond 99,999 and 999 the numbers get longer.
    """
    text = read_csv_text(spark, path)
    if in_file_order:
        numbers = [F.regexp_extract("_file", found, 1).try_cast("long") for found in (r"^part-(\d+)", r"-c(\d+)\.")]
        text = text.orderBy(*numbers, "_file", "_pos")
    return cast_by_name(text, schema)
