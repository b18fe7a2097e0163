"""Learning from every labelled document: tasks learn where the rows lie, and their results are added up.

Only sums the size of a model reach the driver, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sums are taken over integers of this many parts of one, so their order doesn't matter.
PARTS = 2.0**26


def with_label(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """The documents labelled 0 or 1, with that as `label`; an id that repeats in `labels` counts once.

    The join deals the documents by their ids, so that every task meets all kinds of them.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
    return docs.join(known.hint("merge"), "doc_id")


def add_up(
    rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray], shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the matrices that `work` makes of each task's rows, and how many tasks add to each matrix row."""
    names = [f"v{i}" for i in range(shape[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.rint(work(batches) * PARTS).astype(np.int64)
        at = np.flatnonzero(found.any(1))
        yield pa.record_batch([pa.array(at), *(pa.array(np.ascontiguousarray(v)) for v in found[at].T)], ["at", *names])

    table = (
        rows.mapInArrow(run, ", ".join(f"{n} long" for n in ["at", *names]))
        .groupBy("at").agg(F.count("*").alias("tasks"), *[F.sum(n).alias(n) for n in names]).toArrow()
    )
    total, tasks = np.zeros(shape), np.zeros((shape[0], 1))
    at = table["at"].to_numpy()
    total[at] = np.column_stack([table[n].to_numpy() for n in names]) / PARTS
    tasks[at, 0] = table["tasks"].to_numpy()
    return total, tasks


def learn_in_rounds(
    rows: DataFrame, start: np.ndarray, learn: Callable[[np.ndarray, pa.RecordBatch], None], rounds: int
) -> np.ndarray:
    """Weights after `rounds` passes over all rows.

    In each pass every task goes on from the same weights, which `learn` changes
    batch by batch.  The tasks that changed a row of the weights are then averaged.
    """
    weights = start
    for _ in range(rounds):

        def work(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> np.ndarray:
            own = weights.copy()
            for batch in batches:
                if batch.num_rows:
                    learn(own, batch)
            return own - weights

        change, tasks = add_up(rows, work, start.shape)
        weights = weights + change / np.maximum(tasks, 1)
    return weights
