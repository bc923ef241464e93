"""A Spark session configured for the warehouse's jobs.

On a cluster, pass the cluster's own settings through ``spark-submit`` and
only the options below that the cluster leaves unset are applied.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: wall-clock values are read without a zone, ANSI
# errors surface bad input, and adaptive execution sizes shuffles and picks
# broadcast joins from measured sizes (and splits skewed join partitions).
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming dedup keeps one state row per offense: hold it in RocksDB
    # (off-heap, spilling to local disk) rather than in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app: str = "casemart", master: str | None = None, shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the warehouse defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    if master and master.startswith("local"):
        # In local mode the driver JVM runs every task; give it room.
        settings["spark.driver.memory"] = "8g"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
