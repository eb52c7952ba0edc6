"""SparkSession builder and configuration helpers for the txnrisk jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Random forest training shuffles JVM objects, where Kryo is much faster than Java serialization.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "512m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no classes to a session, so all sessions can share one class loader. This and the
    # larger cache avoid recompiling generated code for each stream or after cache eviction.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Local mode only: on a cluster, JVM options and memory are managed by the administrators.
_LOCAL_SETTINGS = {
    # Methods generated for wide rows exceed the JVM's default size limit for JIT compilation.
    "spark.driver.defaultJavaOptions": "-XX:-DontCompileHugeMethods",
    # By default every sort and hash table zeroes a page of up to 64 MB, regardless of row count.
    "spark.buffer.pageSize": "2m",
}


def build_session(
    app_name: str = "txnrisk",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession; ``settings`` override the defaults.

    The jobs run on any session. Leave ``master`` unset under ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name).config(map=_DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings that have no per-call option, and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap generated methods at the JIT compilation limit, unless the caller has set a limit.

    A method that repairs, validates and scales a wide row can exceed 8,000 bytes, above which the
    JVM interprets it by default. Threads that share a session need one enclosing ``with`` block.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    return temporary_settings(spark, {key: spark.conf.get(key, None) or "8000"})


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit file listing to a few tasks per core.

    Spark's default of one task per folder is far more expensive.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return {
        key: spark.conf.get(key, None) or str(2 * spark.sparkContext.defaultParallelism)
    }
