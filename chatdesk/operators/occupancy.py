"""How many time spans are open at once, hour by hour.

Only the starts and ends are looked at, never pairs of spans.  Within an hour a
running sum gives the number open after each of them; from hour to hour the
number left open is carried on, also over hours in which nothing starts or ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatdesk.functions.time import micros_since_epoch

HOUR = 3_600_000_000


def hourly_occupancy(spans: DataFrame, keys: Sequence[str], start: Column, end: Column) -> DataFrame:
    """Per `keys` and clock hour in which a span is open: `n_open`, `open_micros` and `peak`.

    A span is open from `start`, included, to `end`, excluded.  `n_open` counts
    the spans open at some time in the hour, `open_micros` adds up how long they
    were, and `peak` is the most open at one moment.  `hour_start` tells the hour.
    Spans that lack a time or do not end after they start are left out.
    """
    keys = list(keys)
    begins, ends = micros_since_epoch(start), micros_since_epoch(end)
    hour_of = lambda t: F.floor(t / HOUR)
    # A span that ends on the hour has no part in the next one.
    event = lambda t, hour, change: F.struct(t.alias("t"), hour.alias("hour"), F.lit(change).alias("change"))
    events = spans.where(start < end).select(
        *keys, F.explode(F.array(event(begins, hour_of(begins), 1), event(ends, hour_of(ends - 1), -1))).alias("e")
    ).select(*keys, "e.*")
    moments = events.groupBy(*keys, "hour", "t").agg(
        F.sum("change").alias("change"), F.count(F.when(F.col("change") > 0, 1)).alias("started")
    )
    running = F.sum("change").over(Window.partitionBy(*keys, "hour").orderBy("t"))
    hours = moments.withColumn("running", running).groupBy(*keys, "hour").agg(
        F.sum("change").alias("net"), F.sum("started").alias("started"), F.max("running").alias("top"),
        F.sum(F.col("change") * ((F.col("hour") + 1) * HOUR - F.col("t"))).alias("micros"),
    )
    # One row per hour with an event.
    order = Window.partitionBy(*keys).orderBy("hour")
    hours = hours.select(
        "*",
        F.coalesce(F.sum("net").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("hour").over(order).alias("next"),
    )
    before, left_open = F.col("before"), F.col("before") + F.col("net")
    busy = hours.select(
        *keys, "hour", (before + F.col("started")).alias("n_open"),
        (before * HOUR + F.col("micros")).alias("open_micros"), (before + F.greatest("top", F.lit(0))).alias("peak"),
    )
    quiet = hours.where((left_open > 0) & (F.col("next") > F.col("hour") + 1)).select(
        *keys, F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"),
        left_open.alias("n_open"), (left_open * HOUR).alias("open_micros"), left_open.alias("peak"),
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return busy.unionByName(quiet).withColumn("hour_start", F.timestamp_add("HOUR", F.col("hour"), epoch)).drop("hour")
