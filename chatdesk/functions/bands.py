"""Banding of amounts and durations into labelled buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_band(amount: Column, width: int = 50, edges: Sequence[int] = (400, 600, 1000)) -> Column:
    """Label of the band an amount falls in; lower bounds are inclusive.

    At or above the last edge the label is `<edge>+`; between two edges it is
    `<lo>-<hi>`; below the first edge, bands of `width` are labelled
    `<lo>-<lo + width>`.  A NULL amount gives NULL.
    """
    ordered = sorted(edges)
    expr = F.when(amount >= ordered[-1], F.lit(f"{ordered[-1]}+"))
    for lo, hi in zip(reversed(ordered[:-1]), reversed(ordered[1:])):
        expr = expr.when((amount >= lo) & (amount < hi), F.lit(f"{lo}-{hi}"))
    lo = F.floor(amount / width) * width
    # Below this, band edges don't fit a whole number of 64 bits.
    bandable = amount.isNotNull() & (amount > -9.2e18)
    return expr.when(bandable, F.concat(lo.cast("string"), F.lit("-"), (lo + width).cast("string")))


def duration_band(seconds: Column, step_s: int = 300, bands: int = 6) -> Column:
    """`a to b minutes` for `bands` half-open bands of `step_s`, then `N+ minutes`."""
    expr = None
    for i in range(bands):
        lo, hi = i * step_s, (i + 1) * step_s
        label = F.lit(f"{lo // 60} to {hi // 60} minutes")
        cond = (seconds >= lo) & (seconds < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(seconds.isNotNull(), F.lit(f"{bands * step_s // 60}+ minutes"))
