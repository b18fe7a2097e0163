"""Collapsing identical rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_copies(df: DataFrame, cols: Sequence[str] | None = None, out: str = "n_copies") -> DataFrame:
    """One row per distinct row over `cols` (NULLs equal) with its copy count.

    A grouped aggregate with map-side partial counts, so a row repeated many
    times is combined before the shuffle.
    """
    cols = list(cols or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(out))
