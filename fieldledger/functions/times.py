"""Helpers for ``timestamp_ntz`` values that are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day).cast("timestamp_ntz")


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the period of length ``duration`` that contains ``timestamp``, counted from the epoch.

    ``date_trunc`` would depend on the session time zone and its DST transitions.
    """
    epoch_seconds = (timestamp - start_of_day(date(1970, 1, 1))).cast("bigint")
    return F.floor(epoch_seconds / duration.total_seconds())
