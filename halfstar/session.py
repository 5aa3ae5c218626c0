"""Helpers for configuring Spark sessions and running independent jobs concurrently."""

import re
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect performance only, not results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # One study generates about 200 classes, and iterative solvers reuse theirs repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing an expression's call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Lets a join on user and genre reuse the shuffle from a preceding join on user.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # A rating takes about seven bytes in Parquet, so one megabyte is enough to justify a task.
    "spark.sql.files.openCostInBytes": "512k",
}

# Active overrides: (session, config key) -> (reference count, original value).
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session configured with ``settings``, using ``SQL_DEFAULTS`` for unset keys."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    spark = builder.config(map=settings or {}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


@contextmanager
def held_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a setting, restoring it when the last overlapping context exits."""
    with _conf_overrides_lock:
        ref_count, original = _conf_overrides.get((spark, key)) or (
            0,
            spark.conf.get(key, None),
        )
        _conf_overrides[spark, key] = ref_count + 1, original
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, original = _conf_overrides.pop((spark, key))
            if ref_count > 1:
                _conf_overrides[spark, key] = ref_count - 1, original
            elif original is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets one job start while another's last tasks finish. Every action inherits the caller's
    context variables and job group, so cancelling the caller cancels them all.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
