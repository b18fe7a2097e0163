"""Timestamp arithmetic on TIMESTAMP_NTZ columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A timestamp counts microseconds in 64 bits; this many minutes fit.
REPRESENTABLE_MINUTES = 2**63 // 60_000_000 - 1


def add_minutes(ts: Column, minutes: Column) -> Column:
    """`ts` plus `minutes` rounded to whole minutes, halves away from zero (2.5 -> 3).

    NULL if either is NULL, or if no timestamp can hold the result.
    """
    total = minutes + micros_since_epoch(ts) / 60_000_000
    fits = ~F.isnan(minutes) & (F.abs(minutes) < REPRESENTABLE_MINUTES) & (F.abs(total) < REPRESENTABLE_MINUTES)
    return F.timestamp_add("MINUTE", F.when(fits, F.round(minutes, 0).cast("long")), ts)


def add_seconds(ts: Column, seconds: int | Column) -> Column:
    amount = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_add("SECOND", amount, ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from `start` to `end`, both without a time zone.

    The columns are subtracted, since `timestamp_diff` would read them in the
    session's time zone and see an hour that a clock change skipped.  Whole
    seconds and the rest are told apart, as whole numbers are faster than decimals.
    """
    elapsed = end - start
    seconds = elapsed.cast("long")
    rest = elapsed - F.expr("INTERVAL '1' SECOND") * seconds
    return seconds * 1_000_000 + (rest * 1_000_000).cast("long")


def later_of(a: Column, b: Column) -> Column:
    """`a` if it is later than `b`, else `b`.

    Unlike `greatest`, a NULL `b` gives NULL while a NULL `a` gives `b`.
    """
    return F.when(a > b, a).otherwise(b)


def day_start(day_text: Column) -> Column:
    """Midnight of a `yyyyMMdd` day as TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(day_text, F.lit("yyyyMMdd"))


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ, independent of
    the session time zone."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
