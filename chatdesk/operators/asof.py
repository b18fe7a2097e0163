"""Backward as-of left join without building pairs.

For each left row, take the value of the right row with the same key and the
greatest timestamp at or before the left row's clock.  A join-then-group plan
would build every (left, earlier right) pair per key first.  Here both sides
are unioned, ordered by time within each key, and the last right value is
carried forward to the left rows (`ordered.carry_last`).  A key that may hold a
large share of all rows is cut into time slices, which takes a shuffle for each
lookup.  For keys with few rows each (`slice_seconds=None`), all lookups share
one shuffle, and so does a later join on the key.

Ties: among right rows with the same timestamp the greatest value wins
(NULL lowest); right rows at exactly the left clock count (inclusive bound).
A NULL key or clock on the left gives NULL; right rows with a NULL key or
timestamp can never match and are dropped before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatdesk.operators.ordered import SLICE_SECONDS, Carry, carry_last, deal, group_order


@dataclass(frozen=True)
class AsOf:
    """Look up `value` of `right` at the left row's `left_ts` into `out`.

    `right` must hold the join key under the same name as the left side.  With
    `within`, a column of both sides, only rows that agree on it match.
    """

    right: DataFrame
    right_ts: str
    value: str
    left_ts: str
    out: str
    within: str | None = None


def asof_join(
    left: DataFrame,
    key: str,
    lookups: Sequence[AsOf],
    keep_null_keys: bool = True,
    slice_seconds: int | None = SLICE_SECONDS,
    drop_copies: bool = False,
    rows: int = 0,
) -> DataFrame:
    """`left` with one column per lookup; one output row per left row.

    Left rows with a NULL key skip the shuffle and get NULL lookups.  With
    `keep_null_keys=False` they are left out instead; without slices, the result
    then keeps the hash partitioning on `key` for a later join or aggregate.

    `drop_copies` leaves one of each set of equal left rows; it needs
    `slice_seconds=None`.  Copies are told by a 128-bit digest and lie next to each
    other in the order of the last lookup, so columns that nobody reads later
    need not be shuffled or sorted.  `rows` says how many rows to expect on both
    sides together, if they may be many.
    """
    if drop_copies and slice_seconds is not None:
        raise ValueError("copies can only be dropped without time slices")
    left_cols = left.columns
    ts_type = {i: left.schema[lk.left_ts].dataType for i, lk in enumerate(lookups)}
    val_type = {i: lk.right.schema[lk.value].dataType for i, lk in enumerate(lookups)}

    def null_box(i: int):
        return F.lit(None).cast(f"struct<v:{val_type[i].simpleString()}>")

    keyed = left.where(F.col(key).isNotNull())
    without_key = left.where(F.col(key).isNull())
    unkeyed = (without_key.distinct() if drop_copies else without_key).select(
        *left_cols, *[F.lit(None).cast(val_type[i]).alias(lk.out) for i, lk in enumerate(lookups)]
    )
    parts = [
        keyed.select(
            *left_cols,
            F.lit(1).alias("_side"),
            *([F.struct(*[F.xxhash64(F.lit(seed), *left_cols) for seed in (1, 2)]).alias("_copy")] if drop_copies else []),
            *[F.col(lk.left_ts).alias(f"_t{i}") for i, lk in enumerate(lookups)],
            *[null_box(i).alias(f"_v{i}") for i in range(len(lookups))],
        )
    ]
    for i, lk in enumerate(lookups):
        r = lk.right.where(F.col(key).isNotNull() & F.col(lk.right_ts).isNotNull())
        cols = [F.col(key), F.lit(0).alias("_side"), *([F.col(lk.within)] if lk.within else [])]
        for j in range(len(lookups)):
            if j == i:
                cols.append(F.col(lk.right_ts).cast(ts_type[j]).alias(f"_t{j}"))
                cols.append(F.struct(F.col(lk.value).alias("v")).alias(f"_v{j}"))
            else:
                cols.append(F.lit(None).cast(ts_type[j]).alias(f"_t{j}"))
                cols.append(null_box(j).alias(f"_v{j}"))
        parts.append(r.select(*cols))
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p, allowMissingColumns=True)

    # Entries of one lookup have no time in the others and are spread over idle slices there.
    clocks = [f"_t{i}" for i in range(len(lookups))]
    last = ["_copy"] if drop_copies else []
    specs = [
        Carry([f"_t{i}", "_side", f"_v{i}", *last], f"_v{i}", f"_c{i}", idle=clocks, within=lk.within)
        for i, lk in enumerate(lookups)
    ]
    if slice_seconds is None:
        both = deal(both, rows, key)
    carried = carry_last(both, key, specs, slice_seconds)
    if drop_copies:
        before = F.lag("_copy").over(group_order([key], specs[-1]))
        carried = carried.withColumn("_before", before).where(~F.col("_copy").eqNullSafe(F.col("_before")))
    result = carried.where(F.col("_side") == 1).select(
        *left_cols,
        *[
            F.when(F.col(f"_t{i}").isNotNull(), F.col(f"_c{i}.v")).alias(lk.out)
            for i, lk in enumerate(lookups)
        ],
    )
    return result.unionByName(unkeyed) if keep_null_keys else result
