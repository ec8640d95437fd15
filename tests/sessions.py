"""Context managers that temporarily override config and query planning on the shared SparkSession."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import SparkSession

from fieldledger.operators import joins


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def planned_as_large(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and sample every row so hot keys are detected even in small tables."""
    no_broadcasts = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, mock.patch.object(joins, "PROBE_FRACTION", 1.0):
        yield
