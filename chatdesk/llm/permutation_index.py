"""Nearest vectors by how they rank a set of pivots.

Every vector is described by the order in which a few hundred pivots lie around
it.  It is posted in the inverted files of its nearest pivots; a query reads the
files of its own nearest pivots, ranks what it finds by the footrule distance,
the sum of differences in rank over all pivots, and compares the best part by
exact cosine.

Vectors and queries are dealt over a grid of blocks, so that a task holds one
block of each, whatever the size of the table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatdesk.llm.tables import read

PIVOTS = 256
FILES = 16
COMPARED = 0.06
LEAST_COMPARED = 400
BLOCK = 10_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1))[:, None]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class PivotFiles:
    """Inverted files of one block of unit vectors, in ascending order of their ids."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray) -> None:
        self.vectors, self.pivots = vectors, pivots
        self.order, self.ranks = self.permute(vectors)
        nearest = self.order[:, :FILES]
        posted = np.argsort(nearest.ravel(), kind="stable")
        self.files = np.split(posted // nearest.shape[1], np.searchsorted(nearest.ravel()[posted], np.arange(1, len(pivots))))

    def permute(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pivots from near to far, and the rank of each pivot."""
        order = np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")
        ranks = np.empty(order.shape, np.int16)
        np.put_along_axis(ranks, order, np.arange(order.shape[1], dtype=np.int16)[None], 1)
        return order, ranks

    def candidates(self, order: np.ndarray, ranks: np.ndarray, wanted: int) -> np.ndarray:
        """The best part of the posted vectors by footrule distance; all vectors if too few are posted."""
        found = np.unique(np.concatenate([self.files[p] for p in order[:FILES]]))
        if len(found) < max(wanted, LEAST_COMPARED):
            found = np.arange(len(self.vectors))
        keep = max(wanted, LEAST_COMPARED, math.ceil(COMPARED * len(self.vectors)))
        if len(found) > keep:
            footrule = np.abs(self.ranks[found] - ranks).sum(1, dtype=np.int32)
            found = np.sort(found[np.argpartition(footrule, keep)[:keep]])
        return found


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """The `count` rows of `vectors` nearest to each row of `queries`, itself excepted.

    Both have vec_id and embedding.  Returns query_id, rank from 1, vec_id and
    score, the cosine; ties go to the smaller vec_id.  Vectors that are null or
    zero, hold a null or non-finite component, or are not as long as most others,
    take no part, as query or as candidate.  A row that is stored several times
    counts once.  Pivots are the `PIVOTS` vectors with
    the smallest hashes; every vector is indexed.
    """
    part = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = lambda table: table.where("vec_id is not null and embedding is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    ).where(~F.exists("embedding", part) & F.exists("embedding", lambda x: x != 0))
    known = usable(vectors)
    size = known.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, vec_id long, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fits = F.size("embedding") == size["n"]
    known, asked = known.where(fits), usable(queries).where(fits)
    chosen = known.dropDuplicates(["embedding"]).orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()
    pivots = _unit(_matrix(chosen["embedding"]))
    # Of equal vectors only the smallest ids can be among the nearest; one more in case the query is one of them.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    known = (
        known.withColumn("copy", F.dense_rank().over(same)).withColumn("last", F.lag("vec_id").over(same))
        .where((F.col("copy") <= count + 1) & ~F.col("last").eqNullSafe(F.col("vec_id"))).drop("copy", "last")
    )
    blocks = [max(1, math.ceil(n / BLOCK)) for n in (size["count"], asked.count())]
    deal = lambda table, own, other: table.withColumn(f"{own[0]}_block", F.pmod(F.xxhash64("vec_id"), F.lit(own[1]))).withColumn(
        f"{other[0]}_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other[1] - 1).cast("long")))
    )
    sides = [("vector", blocks[0]), ("query", blocks[1])]

    def search(block: pa.Table, questions: pa.Table) -> pa.Table:
        found = {name: [] for name in ("query_id", "vec_id", "score")}
        if block.num_rows and questions.num_rows:
            block = block.sort_by("vec_id")
            ids, rows = block["vec_id"].to_numpy(), _matrix(block["embedding"])
            norms = np.sqrt((rows * rows).sum(1))
            files = PivotFiles(rows / norms[:, None], pivots)
            asked = _matrix(questions["embedding"])
            for own, question, *ranked in zip(questions["vec_id"].to_numpy(), asked, *files.permute(_unit(asked))):
                at = files.candidates(*ranked, count + 1)
                at = at[ids[at] != own]
                scores = (rows[at] * question).sum(1) / (norms[at] * np.sqrt((question * question).sum()))
                best = np.lexsort((ids[at], -scores))[:count]
                found["query_id"].append(np.full(len(best), own))
                found["vec_id"].append(ids[at][best])
                found["score"].append(scores[best])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate([np.zeros(0, kind), *found[name]]) for name, kind in kinds.items()})

    grid = ["vector_block", "query_block"]
    found = (
        deal(known, *sides).groupBy(*grid).cogroup(deal(asked, *sides[::-1]).groupBy(*grid)).applyInArrow(search, schema)
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth vector, to judge an embedding by eye and by label."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
