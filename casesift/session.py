"""Spark sessions tuned for these jobs. Every job also runs on an externally created session."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many steps generate more classes than the default cache size of 100, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Split skewed join partitions even if that adds a shuffle to a later stage.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Applied only if not already set in the cluster configuration.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    **SKEW_JOIN_SETTINGS,
    "spark.sql.parquet.compression.codec": "zstd",
}

# Number of active `default_settings` contexts that rely on each applied (session, setting) pair.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("casesift").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_missing_settings(spark, SQL_DEFAULTS)
    if is_local_mode(spark):
        _apply_missing_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the SQL settings that are not already set on the session.

    Threads share a session's settings, so each is reference-counted and unset only when the last context using it exits.
    """
    with _setting_ref_counts_lock:
        applied_keys = _apply_missing_settings(spark, settings)
        acquired_keys = [
            key
            for key in settings
            if key in applied_keys or _setting_ref_counts[spark, key]
        ]
        _setting_ref_counts.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in acquired_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
