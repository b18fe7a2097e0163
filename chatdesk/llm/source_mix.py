"""Mix sources to target weights without sorting the documents.

Every document has a fixed 60-bit hash.  A source that gives only part of its
words gives the documents whose hash lies under a threshold.  The threshold is
found with histograms: words are summed by source and the leading hash bits,
the bucket in which the budget runs out is found, and only that bucket is
looked at more closely in the next level.  The document on the threshold gives
the words that are still missing, so a source meets its target to the word.

All of it is DataFrame work: the documents are read once into a narrow table,
and every level aggregates that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatdesk.llm.tables import read
from chatdesk.sources.storage import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
LEVELS = 4
LEVEL_BITS = 15
HASH_BITS = LEVELS * LEVEL_BITS


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_repeats: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes.

    Sources in code point order, null last, weigh `weights`, repeated as often
    as needed, and share the words of the whole corpus.  No source gives more
    than `max_repeats` times its words; what it cannot give is shared again by
    weight.  One row per row of `docs`: doc_id, size, source_size, target (of
    its source), copies (whole passes over the document) and taken (words,
    repeats counted).  A document without words, or of a source without words,
    gives 0.  Rows that repeat an id have one hash, and share what is left on
    the threshold in proportion to their sizes.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(doc_id)), 64 - HASH_BITS).alias("hash"),
    ).checkpoint()
    plan = source_targets(sized, weights, max_repeats)
    edge = _threshold(sized, plan)
    limits = plan.alias("p").join(
        edge.alias("e"), F.col("p.source").eqNullSafe(F.col("e.source")), "left"
    ).select("p.source", "source_size", "target", "whole", "edge", "e.left", "edge_size")
    once = (
        F.when(F.col("edge").isNull(), F.lit(0))
        .when(F.col("hash") < F.col("edge"), F.col("size"))
        .when(F.col("hash") == F.col("edge"), F.floor(F.col("size") * F.col("left") / F.col("edge_size")))
        .otherwise(F.lit(0))
    )
    return (
        sized.alias("d")
        .join(limits.alias("l"), F.col("d.source").eqNullSafe(F.col("l.source")))
        .select("d.doc_id", "d.size", "source_size", "target", F.col("whole").alias("copies"), once.alias("part"), "hash")
        .select(
            "doc_id", "size", "source_size", "target",
            (F.col("copies") + (2 * F.col("part") > F.col("size")).cast("long")).alias("copies"),
            (F.col("copies") * F.col("size") + F.col("part")).cast("long").alias("taken"),
        )
    )


def source_targets(sized: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Per source: its size, target, whole passes and the words missing after them.

    Capped sources are those that reach their cap first as all targets rise in
    proportion to their weights, so running totals in that order give the level
    at which the corpus size is met.  These windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    )
    target = F.least(F.col("cap"), F.col("weight") * F.col("level"))
    return (
        sources.withColumn("here", F.struct(F.row_number().over(by_cap).alias("order"), level.alias("level")))
        .withColumn("level", F.min(F.when(F.col("here.level") <= F.col("full_at"), F.col("here"))).over(everything)["level"])
        .withColumn("target", F.when(F.col("source_size") > 0, F.coalesce(target, F.col("cap"))).otherwise(F.lit(0.0)))
        .withColumn("words", F.round("target").cast("long"))
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.col("source_size"))).otherwise(F.lit(0)))
        .select("source", "source_size", "target", "whole", (F.col("words") - F.col("whole") * F.col("source_size")).alias("left"))
    )


def _threshold(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source that gives part of its words: the hash at which its budget runs out,
    the words still missing there and the words of the documents with that hash."""
    edge = plan.where("left > 0").select("source", F.lit(0).cast("long").alias("edge"), "left")
    for level in range(1, LEVELS + 1):
        below = HASH_BITS - level * LEVEL_BITS
        inside = sized.alias("d").join(
            edge.alias("e"),
            F.col("d.source").eqNullSafe(F.col("e.source"))
            & (F.shiftright("d.hash", below + LEVEL_BITS) == F.col("e.edge")),
        )
        buckets = inside.groupBy("d.source", F.shiftright("d.hash", below).alias("bucket")).agg(
            F.sum("size").alias("words"), F.first("e.left").alias("left")
        )
        until = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        edge = (
            buckets.withColumn("until", until)
            .where(F.col("until") > F.col("left"))
            .groupBy("source")
            .agg(F.min(F.struct("bucket", (F.col("left") - F.col("until") + F.col("words")).alias("left"), "words")).alias("b"))
            .select("source", F.col("b.bucket").alias("edge"), F.col("b.left").alias("left"), F.col("b.words").alias("edge_size"))
        )
    return edge


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document, sources weighing 1, 2, 3 in turn."""
    return mix_sources(read(spark, data_dir, "documents"))


def repeat_for_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it.

    The document on a source's threshold is kept if more than half of its words
    are taken.  Columns and texts stay as they are; rows must have distinct ids.
    """
    copies = mix_sources(docs).where("copies > 0").select(F.col("doc_id").alias("_id"), F.sequence(F.lit(1), F.col("copies").cast("int")).alias("_copies"))
    return (
        docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
        .withColumn("_copy", F.explode("_copies"))
        .select(*[docs[c] for c in docs.columns])
    )
