"""Groups of ids that are linked directly or by way of others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatdesk.sources.storage import checkpoint_root


LINKS_PER_TASK = 500_000


def _two_rows(pairs: DataFrame, names: tuple[str, str], *rows: tuple[str, str]) -> DataFrame:
    """For each row one of every pair of its columns, without a union's extra partitions."""
    made = [F.struct(*[F.col(c).alias(name) for c, name in zip(row, names)]) for row in rows]
    return pairs.select(F.explode(F.array(*made)).alias("e")).select("e.*")


def linked_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """`(id, group_id)` for every id in a link, where `group_id` is the least id of its group.

    Each id points to the least one it knows of.  A round first tells all
    neighbours of an id about the least of them, then lets every id skip to what
    its target points to.  That about halves the length of chains, so the number
    of rounds grows with its logarithm.  Links of an id to itself are left out.
    Rounds use as many tasks as there are links for; a few need no shuffle at all.
    """
    checkpoint_root(links.sparkSession)
    settled = lambda pairs: pairs.where("high != low").distinct().checkpoint()
    edges = settled(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")))
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != before:
        before = now
        edges = edges.coalesce(max(1, now[0] // LINKS_PER_TASK))
        # Seen from every id: larger neighbours learn of the least id around it.
        around = _two_rows(edges, ("id", "other"), ("high", "low"), ("low", "high"))
        least = F.least("id", F.min("other").over(Window.partitionBy("id")))
        told = around.withColumn("low", least).where("other > id").select(F.col("other").alias("high"), "low")
        # Seen from its own side: an id keeps only its least target, which gets the others.
        best = told.withColumn("least", F.min("low").over(Window.partitionBy("high")))
        edges = settled(_two_rows(best, ("high", "low"), ("high", "least"), ("low", "least")))
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("group_id")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("group_id")).unionAll(roots)
