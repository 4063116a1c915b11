"""Helpers for creating Spark sessions and running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on customers and SKUs rely on adaptive query execution to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spark's default, INT96, has no column statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A larger codegen cache avoids recompiling shared stages in a session that runs many jobs.
    "spark.sql.codegen.cache.maxEntries": "4000",
}
# Data is small in local mode, so tune for low per-task overhead and full core utilization.
SINGLE_MACHINE_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}
# Spark compares this with the compressed file size, but the in-memory hash table can be 70 times larger.
CONCURRENT_BROADCAST_THRESHOLD_BYTES = 256 << 10
_BROADCAST_THRESHOLD_SETTINGS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=RECOMMENDED_SETTINGS
    )
    if master:
        builder = builder.master(master).config(
            map=SINGLE_MACHINE_SETTINGS if is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether a master URL runs Spark in single-process local mode."""
    return master == "local" or master.startswith("local[")


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of `spark`, overridden by `settings`. The original is not modified."""
    session = spark.newSession()
    # A builder can add core configs, such as the checkpoint directory, to a running session. Allow copying those too.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def build_concurrent_session(spark: SparkSession) -> SparkSession:
    """Create a session with a low broadcast threshold, for jobs that run many joins via `run_concurrently`.

    The driver rebuilds each broadcast table for every action that joins it, and Spark's threshold applies per table,
    not to their total size. A lower threshold in the given session is preserved, and broadcast hints still apply.
    """
    threshold = min(
        spark._jconf.autoBroadcastJoinThreshold(), CONCURRENT_BROADCAST_THRESHOLD_BYTES
    )
    return clone_session(
        spark, dict.fromkeys(_BROADCAST_THRESHOLD_SETTINGS, str(threshold))
    )


def release_freed_memory(spark: SparkSession) -> bool:
    """Trim the driver's native heap to release freed memory to the OS. Return False if the JVM does not support it.

    Compiling many different plans leaves hundreds of megabytes off-heap, which count toward a container's memory limit.
    """
    java_lang = spark._jvm.java.lang
    invoke_args = spark.sparkContext._gateway.new_array(java_lang.Object, 4)
    invoke_args[0] = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    # Use reflection: the implementing class is not exported, so Py4J cannot find the method on the object itself.
    invoke_method = next(
        m
        for m in java_lang.Class.forName("javax.management.MBeanServer").getMethods()
        if m.getName() == "invoke"
    )
    try:
        invoke_method.invoke(
            java_lang.management.ManagementFactory.getPlatformMBeanServer(), invoke_args
        )
    except Py4JError:
        return False
    return True


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_most: int | None = None
) -> list[Any]:
    """Run independent actions concurrently, so that a small write does not leave the cluster idle.

    All actions run to completion. Results are returned in input order, or the first failure is raised. Each running
    action holds its plans and broadcasts in driver memory, so use `at_most` to limit concurrency for long lists.
    """
    with ThreadPoolExecutor(max_workers=at_most or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
