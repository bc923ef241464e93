"""Structured Streaming versions of staging, dedup, landing merges, fact refresh and daily counts.

Sources are Parquet folders read as file streams with a declared schema
(``files_per_batch`` caps the files per micro-batch; by default a batch
takes every file that has arrived); progress lives in
each query's checkpoint, so a stopped job resumes where it left off.
Appends go to Spark's file sink, which commits files exactly once. Upserts
go through ``foreachBatch`` into a ``KeyedTable``: a micro-batch writes the
rows that it changes, as the version of its batch id, so a replayed batch
takes the place of its first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemart.functions.status import is_finalized
from casemart.operators.lookup import CategoryRules, prepare_rules
from casemart.operators.merge import with_keys
from casemart.plans.fact_store import FactStore, land_changes, newest_lines
from casemart.plans.latest import TIE_BREAK_COLUMNS
from casemart.plans.staging import stage_incidents
from casemart.schemas import DELIVERY_SCHEMA, FEED_SCHEMA, LATEST_COLUMNS, OFFENSE_KEY
from casemart.sources.keyed import KeyedTable


def read_stream(
    spark: SparkSession, folder: str, file_glob: str, schema=FEED_SCHEMA, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``file_glob``.

    Columns bind by name to the declared schema, so reordered or added
    columns in new files do not shift values. Sub-folders are searched too,
    since a delivery often arrives as a folder of part files.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream_source(spark: SparkSession, path: str) -> tuple[str, str]:
    """``(folder, file glob)`` that streams the table stored at ``path``.

    A table stored as a folder of part files streams that folder; a table
    stored as a single file streams its parent folder filtered to its name,
    because a file stream needs a folder.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return path, "*.parquet"
    parent = path.rstrip("/").rsplit("/", 1)
    return parent[0], parent[1]


def _run(writer, available_now: bool = True) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stage_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    rules: DataFrame | CategoryRules,
    out_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append the staged form of every arriving line to a Parquet staging table.

    ``_loaded_at`` is the instant of the micro-batch that staged the row. The
    file sink and the checkpoint together give each line exactly once, also
    across a stop and restart.
    """
    staged = stage_incidents(read_stream(spark, folder, file_glob, FEED_SCHEMA, files_per_batch), prepare_rules(rules))
    writer = (
        staged.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer)


def _best_per_key(staged: DataFrame) -> DataFrame:
    """Streaming aggregation keeping, per key, the row that ranks first so far.

    The ranking struct compares like the batch ordering: finalized first,
    then report time, report id and the tie-break columns, with NULL lowest.
    Spark keeps one aggregation buffer per key in its state store.
    """
    rank = F.struct(
        is_finalized("resolution").alias("f"),
        F.col("report_datetime").alias("t"),
        F.col("incident_id").alias("i"),
        *[F.col(c).alias(f"k{n}") for n, c in enumerate(TIE_BREAK_COLUMNS)],
    )
    payload = F.struct(*[F.col(c) for c in LATEST_COLUMNS])
    return (
        staged.groupBy(*OFFENSE_KEY)
        .agg(F.max_by(payload, rank).alias("_best"))
        .select(*[F.col(f"_best.{c}").alias(c) for c in LATEST_COLUMNS])
    )


def latest_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    rules: DataFrame | CategoryRules,
    table_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    daily_counts_root: str | None = None,
) -> StreamingQuery:
    """Keep one authoritative row per case and code as lines stream in.

    Each micro-batch emits the keys whose best row changed, and only these
    are written. With ``daily_counts_root``, offense and case counts per
    incident date are kept too: only the dates touched by replaced or new
    rows are recounted, so late lines update their (possibly old) dates.
    """
    staged = stage_incidents(read_stream(spark, folder, file_glob, FEED_SCHEMA, files_per_batch), prepare_rules(rules))
    best = _best_per_key(staged)
    table = latest_table(spark, table_root)
    counts = daily_counts_table(spark, daily_counts_root) if daily_counts_root else None
    _open(table, spark.createDataFrame([], best.schema))
    if counts is not None:
        _open(counts, spark.createDataFrame([], "incident_date date, offenses bigint, cases bigint"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        changed = table.change(batch, version)
        if counts is not None:
            _recount_dates(counts, table, changed, version)

    writer = best.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(writer)


def latest_table(spark: SparkSession, root: str) -> KeyedTable:
    """The latest offenses that ``latest_stream`` keeps under ``root``."""
    return KeyedTable(spark, root, OFFENSE_KEY)


def daily_counts_table(spark: SparkSession, root: str) -> KeyedTable:
    """The daily counts that ``latest_stream`` keeps under ``root``."""
    return KeyedTable(spark, root, ["incident_date"])


def landing_table(spark: SparkSession, root: str) -> KeyedTable:
    """The landing that ``landing_merge_stream`` keeps under ``root``."""
    return KeyedTable(spark, root, ["row_id"])


def _open(table: KeyedTable, first: DataFrame) -> None:
    """Start a new table with ``first``, or fold the changes of earlier runs."""
    if table.version() is None:
        table.replace(first)
    else:
        table.fold()


def _recount_dates(counts: KeyedTable, table: KeyedTable, changed: DataFrame, version: int) -> None:
    """Recount offenses and cases for the incident dates a micro-batch touched."""
    day = F.to_date("incident_datetime").alias("incident_date")
    replaced = with_keys(table.read(before=version), changed, OFFENSE_KEY)
    touched = replaced.select(day).unionByName(changed.select(day)).distinct()
    on_touched = table.read(before=version + 1).select(day, "incident_number").join(touched, "incident_date", "left_semi")
    recount = on_touched.groupBy("incident_date").agg(
        F.count(F.lit(1)).alias("offenses"), F.count_distinct("incident_number").alias("cases"))
    counts.change(recount, version, deleted=touched)


def landing_merge_stream(
    spark: SparkSession,
    landing: DataFrame,
    folder: str,
    file_glob: str,
    table_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Upsert arriving deliveries into the landing by ``row_id``, newest line winning.

    The landing starts as ``landing``, with one line per ``row_id``. Each
    micro-batch writes the delivered lines that change something, so
    replaying a batch changes nothing.
    """
    table = landing_table(spark, table_root)
    _open(table, newest_lines(landing))
    deliveries = read_stream(spark, folder, file_glob, DELIVERY_SCHEMA, files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        land_changes(table, batch, batch_id + 1)

    writer = deliveries.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(writer)


def refresh_fact_stream(
    spark: SparkSession,
    feed: DataFrame,
    rules: DataFrame | CategoryRules,
    folder: str,
    file_glob: str,
    warehouse_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the offense fact current as deliveries arrive.

    The first fact is built from ``feed``. Each micro-batch ranks only the
    offenses that it touches, against their full history; see ``FactStore``.
    A key that one delivery brings and a later one corrects away leaves no
    trace; keys of the first fact are never deleted.
    """
    store = FactStore(spark, warehouse_root, rules)
    store.start(feed)
    store.fold()
    deliveries = read_stream(spark, folder, file_glob, DELIVERY_SCHEMA, files_per_batch)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        store.take_in(batch, batch_id + 1)

    writer = deliveries.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return _run(writer)
