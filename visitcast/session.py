"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SEED = 42

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "5000",
    # The JVM does not JIT-compile methods over 8,000 bytes, and takes many seconds to compile one half that size.
    "spark.sql.codegen.hugeMethodLimit": "3500",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("visitcast").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently[T](
    spark: SparkSession, funcs: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run callables that submit Spark jobs in a thread pool and return their results in input order.

    Model fits and small aggregations are sequences of short jobs, so running one at a time leaves most
    of the cluster idle. The threads inherit the caller's job group, so their jobs can be cancelled with it.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_per_key[K, T](
    spark: SparkSession, keys: Collection[K], func: Callable[[K], T]
) -> dict[K, T]:
    """Return ``{key: func(key)}`` for a small set of keys, such as horizons, using :func:`run_concurrently`."""
    return dict(
        zip(
            keys,
            run_concurrently(spark, [partial(func, key) for key in keys]),
            strict=True,
        )
    )
