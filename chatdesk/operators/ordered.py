"""Carrying values forward along an order within groups of any size.

`carry_last` gives each row the last non-NULL value of a column at or before
it (or strictly before it) in a per-group order.  It is the common core of
"previous row" (`lag`) and of the as-of join.  Groups are cut into time
slices: each slice runs its own window, a small summary holds the last value of
every slice, and the first rows of a slice take the value carried out of the
slices before it.  So a key with a large share of all rows, such as the
logged-out user or NULL, is spread over many tasks by the same plan as any other.
Keys that only ever have a few rows, such as orders, need no slices: all their
columns are then carried over one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chatdesk.functions.time import micros_since_epoch

SLICE_SECONDS = 3600

# First slice of rows without a timestamp, which come last.
_LAST_SLICE = 2**62
_IDLE_SLICES = 1024

# A task sorts its rows in memory several times over.
ROWS_PER_TASK = 500_000


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """`df`, expected to hold about `rows` rows, dealt by `keys` over tasks of bounded size.

    Without need for more tasks than the session's shuffles have, it is left as it is.
    """
    tasks = math.ceil(rows / ROWS_PER_TASK)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(tasks, *keys)


@dataclass(frozen=True)
class Carry:
    """One carried column.

    `order` names the columns of the per-group order, all ascending.  The
    first is a timestamp with NULLs sorted last (it also slices hot groups);
    the rest sort NULLs first.  The last non-NULL `value` is carried into
    `out`; `inclusive` says whether the row's own value counts.  `idle` names
    columns that spread the rows without a timestamp, if those neither have a
    value nor need one.  `within` names a column that cuts each group into parts
    of their own.
    """

    order: Sequence[str]
    value: str
    out: str
    inclusive: bool = True
    idle: Sequence[str] = ()
    within: str | None = None


def _order_columns(order: Sequence[str]) -> list[Column]:
    first, *rest = order
    return [F.asc_nulls_last(first)] + [F.asc(c) for c in rest]


def group_order(keys: Sequence[str], spec: Carry) -> WindowSpec:
    """The groups and the order in which a column is carried."""
    return Window.partitionBy(*keys, *([spec.within] if spec.within else [])).orderBy(*_order_columns(spec.order))


def _window_carry(df: DataFrame, keys: list[str], spec: Carry, out: str) -> DataFrame:
    frame_end = Window.currentRow if spec.inclusive else -1
    w = group_order(keys, spec).rowsBetween(Window.unboundedPreceding, frame_end)
    return df.withColumn(out, F.last(spec.value, ignorenulls=True).over(w))


def _time_slice(ts: str, slice_seconds: int, spread: Column) -> Column:
    """Number of the time slice a row lies in; rows without a time come last."""
    micros = micros_since_epoch(F.col(ts))
    return F.coalesce(F.floor(micros / (slice_seconds * 1_000_000)), F.lit(_LAST_SLICE) + spread)


def _sliced_carry(df: DataFrame, key: str, spec: Carry, slice_seconds: int) -> DataFrame:
    if spec.within:
        raise ValueError("groups that are cut into time slices can't have parts of their own")
    first, *rest = spec.order
    spread = F.pmod(F.xxhash64(*spec.idle), F.lit(_IDLE_SLICES)) if spec.idle else F.lit(0)
    sliced = df.withColumn("_slice", _time_slice(first, slice_seconds, spread))
    inner = _window_carry(sliced, [key, "_slice"], spec, "_within")
    # Struct whose max is the last row of a slice in the window's order.
    order_struct = [F.col(first).isNull().alias("_n"), F.col(first).alias("_t")] + [
        F.col(c).alias(f"_o{i}") for i, c in enumerate(rest)
    ]
    # One row per slice: its last carried value (NULL if it has none), then
    # the last value of the slices before it.
    summary = sliced.groupBy(key, "_slice").agg(
        F.max(
            F.when(
                F.col(spec.value).isNotNull(),
                F.struct(*order_struct, F.col(spec.value).alias("_v")),
            )
        ).alias("_last")
    )
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        F.col(key).alias("_k"),
        F.col("_slice").alias("_s"),
        F.last(F.col("_last._v"), ignorenulls=True).over(before).alias("_from_before"),
    )
    joined = inner.join(
        summary,
        inner[key].eqNullSafe(summary["_k"]) & (inner["_slice"] == summary["_s"]),
        "left",
    )
    return joined.withColumn(spec.out, F.coalesce("_within", "_from_before")).drop(
        "_slice", "_within", "_k", "_s", "_from_before"
    )


def carry_last(
    df: DataFrame, key: str, specs: Sequence[Carry], slice_seconds: int | None = SLICE_SECONDS
) -> DataFrame:
    """Apply every `Carry` in `specs` within groups of `key`; NULL keys form one group.

    With `slice_seconds=None` each group is one window, and the result keeps the
    hash partitioning on `key`.
    """
    for spec in specs:
        df = _window_carry(df, [key], spec, spec.out) if slice_seconds is None else _sliced_carry(df, key, spec, slice_seconds)
    return df


def previous_value(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    slice_seconds: int = SLICE_SECONDS,
    rows: int = 0,
) -> DataFrame:
    """`out` = `value` of the row just before this one in `order` within `key`.

    Like `lag`, but a key holding a large share of the rows does not become one
    straggler task.  Each time slice runs its own `lag`, which serves all rows but
    its first.  That one follows the last row of an earlier slice, so a second `lag`
    runs over the first and last rows of all slices.  Rows that tie in `order` are
    told apart by the other columns, which must be sortable.  `rows` says how many
    rows to expect, if they may be many.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ties = [F.asc(c) for c in df.columns if c not in keys and c not in order]
    # In a struct, a NULL value still counts as a row.
    boxed = df.withColumn("_box", F.struct(F.col(value).alias("v"))).withColumn(
        "_slice", _time_slice(order[0], slice_seconds, F.lit(0))
    )
    in_slice = Window.partitionBy(*keys, "_slice").orderBy(*_order_columns(order), *ties)
    found = deal(boxed, rows, *keys, "_slice").select(
        "*", F.lag("_box").over(in_slice).alias("_prev"), F.lead("_box").over(in_slice).alias("_next")
    )
    ends = found.where(F.col("_prev").isNull() | F.col("_next").isNull())
    across = Window.partitionBy(*keys).orderBy(*_order_columns(order), *ties)
    firsts = deal(ends, rows, *keys).withColumn("_before", F.lag("_box").over(across)).where(F.col("_prev").isNull())
    return (
        found.where(F.col("_prev").isNotNull())
        .select(*df.columns, F.col("_prev.v").alias(out))
        .unionByName(firsts.select(*df.columns, F.col("_before.v").alias(out)))
    )
