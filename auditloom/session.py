"""Spark session configuration and a helper for processing tables concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_CONFIG = {
    # AQE uses runtime statistics to size shuffles, choose broadcasts and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark records only the average size of a task's shuffle blocks, which
    # would hide skew from AQE. This records accurate sizes for skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Results do not depend on the time zone; pinning it only keeps logs and ad hoc SQL predictable.
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # The jobs add no JARs of their own. With a class loader per session, every generated class is
    # looked up remotely and recompiled per stream. Loops also overflow the default codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_CONCURRENT_TABLES = 8


def build_session(
    app_name: str = "auditloom",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_CONFIG, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def one_file_per_task(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the session's scans to at most one file per task.

    Spark packs files into partitions by compressed size, which can give a task far more rows than
    it has capacity to sort.
    """
    open_cost_key = "spark.sql.files.openCostInBytes"
    original_open_cost = spark.conf.get(open_cost_key)
    spark.conf.set(open_cost_key, spark.conf.get("spark.sql.files.maxPartitionBytes"))
    try:
        yield
    finally:
        spark.conf.set(open_cost_key, original_open_cost)


def for_each_table(
    spark: SparkSession, names: Iterable[str], func: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``func`` for each table concurrently, so that small tables do not leave executors idle.

    If one call fails, the others still finish before the error is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
