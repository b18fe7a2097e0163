"""Grouped arg-max that keeps a NULL value when it is the latest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame, keys: Sequence[str], ts: str, value: str, out: str, ts_out: str | None = None
) -> DataFrame:
    """Per group, `value` on the row with the greatest `ts`, even if NULL.

    Rows with a NULL `ts` never win.  Among rows sharing the greatest `ts`,
    the greatest value is taken (NULL lowest), which makes ties repeatable.
    The max of a (ts, value) struct is a partial aggregate, so hot groups are
    combined map-side.
    """
    best = F.max(F.struct(F.col(ts).alias("t"), F.col(value).alias("v")))
    res = df.where(F.col(ts).isNotNull()).groupBy(*keys).agg(best.alias("_best"))
    cols = [*keys]
    if ts_out:
        cols.append(F.col("_best.t").alias(ts_out))
    cols.append(F.col("_best.v").alias(out))
    return res.select(*cols)
