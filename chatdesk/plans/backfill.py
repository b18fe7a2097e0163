"""Backfill of many days in few jobs, equal to successive daily refreshes.

Running the scheduled refresh (window of two days) for end days a..b in
order leaves day d in [a-1, b-1] holding the mart rows of window (d, d+1)
and day b those of window (b-1, b): each run rewrites both of its days, and
the later run wins.  `backfill_rows` computes exactly that final content for
the whole chunk in one plan, giving each chat the start `_w` of the window
that last wrote its day:

* chats of day d are looked up in window `_w(d)` only;
* a bot event of day x belongs to the windows starting on x-1 and x, so it
  is copied into those two and the previous step is found per (user, window);
* the order lookback becomes a range condition on the `tab_id` join, so the
  order rows are read once for the chunk, not once per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatdesk import config as C
from chatdesk.operators import AsOf, asof_join
from chatdesk.plans.intents import filter_intents, previous_node
from chatdesk.plans.mart import chats_in_window, conform, derive_columns, order_columns, tag_entries
from chatdesk.sources.tables import day_range, scan_days, shift_day


def as_date(day: Column | str) -> Column:
    """The date of a `yyyyMMdd` day, given as a column or as text."""
    return F.to_date(F.lit(day), "yyyyMMdd")


def backfill_rows(
    chats: DataFrame,
    orders: DataFrame,
    tab_meta: DataFrame,
    bot_events: DataFrame,
    first_end: str,
    last_end: str,
    cfg: C.JobConfig = C.DEFAULT_JOB,
) -> DataFrame:
    """Final mart rows of days [first_end - 1, last_end] after daily refreshes
    with end days first_end..last_end (two-day windows), in declared columns."""
    lo, hi = shift_day(first_end, -1), last_end
    last_start = shift_day(last_end, -1)
    kept = chats_in_window(chats, lo, hi, cfg).withColumn(
        "_w", F.least(as_date(F.col("dt")), as_date(last_start))
    )

    # Bot events copied into each window [w, w + 1] they fall in.
    day = as_date(F.col("dt"))
    copies = scan_days(bot_events, lo, hi).withColumn(
        "_w", F.explode(F.array(F.date_sub(day, 1), day))
    ).where(F.col("_w").between(as_date(lo), as_date(last_start)))
    order_rows = scan_days(orders, shift_day(lo, -cfg.lookback_days), hi)
    n_steps = 2 * scan_days(bot_events, lo, hi).count()
    return rows_of_windows(kept, copies, n_steps, order_rows, tab_meta, F.date_add("_w", 1), cfg)


def rows_of_windows(
    chats: DataFrame,
    bot_events: DataFrame,
    n_steps: int,
    orders: DataFrame,
    tab_meta: DataFrame,
    until: Column,
    cfg: C.JobConfig,
) -> DataFrame:
    """Mart rows of chats that each belong to a window of their own.

    `_w` is the date of the window's first day, in the chats and in the bot events,
    which repeat for every window they fall in; `until` is that of its last day, told
    from `_w`.  A bot step only follows steps of its own window, and orders count
    from the lookback before the window to its end.  `n_steps` says about how many
    rows the bot events have.
    """
    steps = filter_intents(previous_node(bot_events, "_w", rows=n_steps))
    intents = steps.select("tab_id", "_w", "node", "created_at")

    # Both lookups and the order join share one shuffle of the chats by order.
    looked_up = asof_join(
        chats.where(F.col("tab_id").isNotNull()),
        "tab_id",
        [
            AsOf(tag_entries(tab_meta, cfg), "added_on", "label", "resolved_at", "tags"),
            AsOf(intents, "created_at", "node", "assigned_at", "node", within="_w"),
        ],
        keep_null_keys=False,
        slice_seconds=None,
        drop_copies=True,
        rows=chats.count() + n_steps + tab_meta.count(),
    )
    unkeyed = chats.where(F.col("tab_id").isNull()).distinct()

    side = order_columns(orders, cfg, as_date(F.col("dt")).alias("_odt")).withColumnRenamed("tab_id", "_otab")
    keyed = looked_up.withColumn("_from", F.date_sub("_w", cfg.lookback_days)).withColumn("_until", until)
    in_lookback = (
        (keyed["tab_id"] == side["_otab"])
        & (side["_odt"] >= keyed["_from"])
        & (side["_odt"] <= keyed["_until"])
    )
    joined = keyed.join(side, in_lookback, "left").drop("_otab", "_odt", "_from", "_until")
    rows = joined.unionByName(unkeyed, allowMissingColumns=True).drop("_w")
    return conform(derive_columns(rows, cfg))
