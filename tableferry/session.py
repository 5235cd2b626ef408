"""Spark sessions tuned for load jobs. The library also works with any other session."""

from __future__ import annotations

import os
import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join key even if that adds a shuffle to the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "tableferry",
    *,
    master: str | None = None,
    hive: bool = False,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    if hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def local_session(
    base_dir: str,
    *,
    cores: int | None = None,
    memory: str = "4g",
    task_attempts: int = 1,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a local-mode session for experiments and tests, with all files under ``base_dir``."""
    cores = cores or os.cpu_count()
    java_options = [
        f"-Dderby.stream.error.file={base_dir}/derby.log",
        # Embedded databases are discarded with the session, so they can skip disk syncs.
        "-Dderby.system.durability=test",
        # Without its native library, Hadoop spawns a process for every file that it creates.
        *(
            ["-Djdk.lang.Process.launchMechanism=VFORK"]
            if sys.platform == "linux"
            else []
        ),
        "-XX:+UseParallelGC",
        "-XX:MetaspaceSize=512m",
    ]
    local_settings = {
        "spark.checkpoint.dir": f"{base_dir}/shared",
        "spark.sql.warehouse.dir": f"{base_dir}/warehouse",
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": " ".join(java_options),
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        # Listing local directories on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        # Lets streaming queries share generated code even though each has its own session.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    master = (
        f"local[{cores},{task_attempts}]" if task_attempts > 1 else f"local[{cores}]"
    )
    return build_session(master=master, settings={**local_settings, **(settings or {})})


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def uses_hive(spark: SparkSession) -> bool:
    """Whether the session's catalog is a Hive metastore, which outlasts the application."""
    return spark.conf.get("spark.sql.catalogImplementation") == "hive"
