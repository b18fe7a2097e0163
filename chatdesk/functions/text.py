"""Normalisation of free text and ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(text: Column) -> Column:
    """Trimmed and lower-cased text; NULL stays NULL."""
    return F.lower(F.trim(text))


def csat_score(csat: Column) -> Column:
    """The rating 1-5 as an int when the trimmed text is exactly one such digit."""
    trimmed = F.trim(csat)
    return F.when(trimmed.isin("1", "2", "3", "4", "5"), trimmed.cast("int"))
