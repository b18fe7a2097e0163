"""Dictionary lookups as literal maps, evaluated inside generated code."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(code: Column, mapping: Mapping[str, str]) -> Column:
    """Label of `code` by exact text match; NULL for any code not in `mapping`."""
    pairs = []
    for key, label in mapping.items():
        pairs.extend([F.lit(key), F.lit(label)])
    return F.try_element_at(F.create_map(*pairs), code)
