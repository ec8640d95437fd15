"""Helpers to limit the off-heap memory used by text processing, which Spark can neither track nor spill."""

import ctypes
import sys
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import SparkSession

from fieldledger.llm.words import SLICE_BYTES
from fieldledger.session import default_settings, register_pickle_by_value

register_pickle_by_value(__name__)

_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Parquet reader and Arrow batches to about one text slice, unless the session already sets their sizes.

    Spark's default batches hold thousands of rows. For documents that is tens of megabytes, in several copies per task.
    """
    return default_settings(spark, _SMALL_BATCH_CONF)


def release_unused_memory() -> None:
    """Release freed memory to the OS. Python workers are reused across tasks, and their allocators would retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
