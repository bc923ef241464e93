"""Immutable snapshots and atomic publication of warehouse builds.

Plain Parquet has no transactions, and overwriting a path that the same
plan reads deletes the input before it is read. So every build or refresh
writes its tables under a fresh folder and never overwrites anything.
Publication appends one small record naming that folder to a log; readers
take the newest record, so they always see whole tables of a single build,
and a stopped or failed build leaves the published tables untouched.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLICATIONS = "_publications"


def new_snapshot_id() -> str:
    """Sortable unique id: UTC time to the microsecond plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's ``spark.checkpoint.dir``.

    When neither the setting nor a checkpoint folder exists and Spark runs in local mode, a fresh local
    folder becomes the checkpoint folder. On a cluster the
    setting is required, because a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running warehouse jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="casemart-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def table_root(spark: SparkSession, name: str) -> str:
    """The lasting folder of a table that a job of its own stores."""
    return f"{work_root(spark)}/casemart/lasting/{name}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared root."""
    return f"{work_root(spark)}/casemart/{job}/{new_snapshot_id()}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as Parquet to a new path; refuses to overwrite."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def publish(spark: SparkSession, root: str, snapshot_id: str, location: str, kind: str = "build") -> None:
    """Append a publication record naming ``location`` as the current tables."""
    record = spark.range(1).select(
        F.lit(snapshot_id).alias("snapshot_id"),
        F.lit(kind).alias("kind"),
        F.lit(location).alias("location"),
        F.current_timestamp().alias("published_at"),
    )
    record.coalesce(1).write.mode("errorifexists").parquet(f"{root}/{PUBLICATIONS}/{snapshot_id}")


def published_location(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published snapshot under ``root``, or None."""
    try:
        log = spark.read.parquet(f"{root}/{PUBLICATIONS}/*")
    except AnalysisException:
        return None
    row = log.orderBy(F.col("snapshot_id").desc()).select("location").first()
    return None if row is None else row["location"]


def build_path(root: str, name: str, snapshot_id: str) -> str:
    """Where a build keeps a table: all builds of a table lie in one folder, told apart by ``build``."""
    return f"{root}/tables/{name}/build={snapshot_id}"


def create_views(spark: SparkSession, root: str, names: Iterable[str], prefix: str = "casemart_") -> list[str]:
    """Lasting names for the published tables under ``root``, in the session's catalog.

    A view reads the newest publication record each time it is queried. So one
    appended record moves all views to a new build at once, and the views
    never change. ``prefix`` may name a database: ``"reports."``. With a shared
    catalog such as a Hive metastore, every later session finds the names.
    """
    newest = f"SELECT max(snapshot_id) FROM parquet.`{root}/{PUBLICATIONS}/*`"
    for name in names:
        table = f"{root}/tables/{name}"
        columns = ", ".join(f"`{c}`" for c in spark.read.parquet(table).columns if c != "build")
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}{name} AS SELECT {columns} FROM parquet.`{table}` WHERE build = ({newest})")
    return [f"{prefix}{name}" for name in names]


def replace_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Store ``df`` as the whole table ``name`` under ``root``, in place of what readers saw before."""
    snapshot_id = new_snapshot_id()
    path = write_table(df, build_path(root, name, snapshot_id))
    publish(df.sparkSession, root, snapshot_id, path, kind="table")
    create_views(df.sparkSession, root, [name])
    return read_table(df.sparkSession, path)
