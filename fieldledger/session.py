"""Spark session setup for the CLI, and serialisation of task code for executors."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache generated code for plans that run repeatedly, such as micro-batches and graph iterations.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; master, memory and partition counts come from ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName("fieldledger")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    apply_default_settings(spark, get_local_mode_settings(spark))
    return spark


def get_local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings; by default Spark uses 200 state stores per stream and one core per small file."""
    if not spark.sparkContext.master.startswith("local["):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": "512k",
    }


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the ``settings`` that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Like ``apply_default_settings``, but unset the applied keys when the ``with`` block exits."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle these modules' functions by value, so that the modules need not be installed on executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
