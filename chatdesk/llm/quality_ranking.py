"""Rank documents by quality from pairwise preferences.

A document labelled good is preferred to one labelled bad.  The Bradley-Terry
model gives each document a worth, here a weighted sum of features of its text,
and says that the better one wins with the logistic of the difference.  Some
features measure the surface (symbols, capitals, repetition), others the content:
which words follow each other, hashed into buckets.  Scores are plain column
expressions, so ranking a corpus is one pass without Python on the executors;
only learning, from every labelled document, runs in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from chatdesk.llm.tables import in_fold, read
from chatdesk.llm.training import add_up, learn_in_rounds, with_label
from chatdesk.sources.storage import scratch_folder

MARKS = "|%$#&*!@~^_<>{}[]\\=+"
PAIR_BUCKETS = 256


def split_text(docs: DataFrame) -> DataFrame:
    """Each row of `docs` as `doc`, with its text, words and word pairs, worked out once for all features.

    A pair is a hash of a word and the word after it, case ignored; the last word stands alone.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select(
        F.struct("*").alias("doc"), text.alias("text"), F.filter(F.split(text, r"\s+"), lambda w: w != "").alias("words")
    )
    single = words.select("*", F.transform("words", lambda w: F.xxhash64(F.lower(w))).alias("single"))
    following = F.slice("single", 2, F.greatest(F.size("single"), F.lit(1)))
    return single.select("doc", "text", "words", F.zip_with("single", following, lambda a, b: F.xxhash64(a, b)).alias("pairs"))


def text_features() -> dict[str, Column]:
    """What tells prose from word lists, shouting, symbol noise and repetition, from the columns of `split_text`."""
    text, words = F.col("text"), F.col("words")
    count, chars = F.size(words) + 1.0, F.length(text) + 1.0
    letters = F.length(F.regexp_replace(text, r"\P{L}+", "")) + 1.0
    capitals = F.length(F.regexp_replace(text, r"\P{Lu}+", ""))
    return {
        "variety": F.size(F.array_distinct(words)) / count,
        "pair_variety": F.size(F.array_distinct("pairs")) / count,
        "capitals": capitals / letters,
        "other_characters": 1 - letters / chars,
        "marks": 1 - (F.length(F.translate(text, MARKS, "")) + 1) / chars,
        "short_words": F.size(F.filter(words, lambda w: F.length(w) <= 3)) / count,
        "word_length": F.least(letters / count, F.lit(20.0)),
        "length": F.log(count),
    }


@F.pandas_udf(ArrayType(FloatType()))
def pair_shares(pairs: pd.Series) -> pd.Series:
    """How a text's word pairs spread over the buckets; the shares add up to 1, or to 0 without words."""
    return pairs.map(lambda p: (np.bincount(p % PAIR_BUCKETS, minlength=PAIR_BUCKETS) / max(len(p), 1)).astype("float32"))


@dataclass
class Ranking:
    """Weights of the features and of the word-pair buckets, the level at which good and bad are even, and the cut."""

    weights: dict[str, float]
    pair_weights: list[float]
    level: float
    cut: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Each row of `docs` as `doc`, with its `score`."""
        features, by_bucket = text_features(), F.lit(self.pair_weights)
        total = F.aggregate("pairs", F.lit(0.0), lambda total, p: total + F.get(by_bucket, F.pmod(p, F.lit(PAIR_BUCKETS)).cast("int")))
        worth = sum((features[k] * F.lit(w) for k, w in self.weights.items()), F.lit(self.level))
        worth += total / F.greatest(F.size("pairs"), F.lit(1))
        return split_text(docs).select("doc", (1 / (1 + F.exp(-worth))).alias("score"))


def rank_pairs(weights: np.ndarray, good: np.ndarray, bad: np.ndarray, steps: int = 600, pairs: int = 512) -> None:
    """Improve Bradley-Terry weights by gradient steps on random (good, bad) pairs of feature rows; no row is left out."""
    rng = np.random.default_rng(len(good))
    deal = lambda rows: np.resize(rng.permutation(len(rows)), (max(steps, -(-len(rows) // pairs)), pairs))
    good_turns, bad_turns = deal(good), deal(bad)
    for turn in range(max(len(good_turns), len(bad_turns))):
        ahead = good[good_turns[turn % len(good_turns)]] - bad[rng.permutation(bad_turns[turn % len(bad_turns)])]
        surprise = 1 / (1 + np.exp(np.clip(ahead @ weights, -30, 30)))
        weights += 0.3 * ((ahead * surprise[:, None]).mean(0) - 1e-4 * weights)


def _feature_rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.hstack([batch[k].flatten().to_numpy().reshape(batch.num_rows, -1) for k in ("features", "pairs")]).astype(float)


def fit_ranking(docs: DataFrame, labels: DataFrame, rounds: int = 5, keep: float = 0.999) -> Ranking | None:
    """Learn from every labelled document; None unless both labels occur.

    `docs` has doc_id and text, `labels` has doc_id and quality.  The cut is the
    score quantile that `keep` of the documents labelled good exceed.
    """
    names = list(text_features())
    size = len(names) + PAIR_BUCKETS

    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """For bad and good documents, the sum of each feature and of its square; the last column counts them."""
        found = np.zeros((size + 1, 4))
        for batch in batches:
            rows, label = np.hstack([_feature_rows(batch), np.ones((batch.num_rows, 1))]), batch["label"].to_numpy()
            for k in (0, 1):
                found[:, k] += rows[label == k].sum(0)
                found[:, 2 + k] += (rows[label == k] ** 2).sum(0)
        return found

    with scratch_folder(docs.sparkSession, "quality") as folder:
        features = F.array(*[v.cast("float") for v in text_features().values()]).alias("features")
        texts = split_text(with_label(docs.select("doc_id", "text"), labels, "quality"))
        texts.select("doc.label", features, pair_shares("pairs").alias("pairs")).write.parquet(folder)
        rows = docs.sparkSession.read.parquet(folder)
        sums = add_up(rows, moments, (size + 1, 4))[0]
        counts = sums[-1, :2]
        if not all(counts):
            return None
        middle = sums[:-1, :2].sum(1) / counts.sum()
        spread = np.sqrt(np.maximum(0, sums[:-1, 2:].sum(1) / counts.sum() - middle**2)) + 1e-6
        # All buckets together weigh less than one other feature, so that few labels are not learned by heart.
        spread[len(names) :] *= 2 * PAIR_BUCKETS**0.5
        typical = ((sums[:-1, :2] / counts).T - middle) / spread

        def learn(weights: np.ndarray, batch: pa.RecordBatch) -> None:
            found, label = (_feature_rows(batch) - middle) / spread, batch["label"].to_numpy()
            # Where one label is missing, its average document stands in.
            bad, good = (found[label == k] if (label == k).any() else typical[k : k + 1] for k in (0, 1))
            rank_pairs(weights[:, 0], good, bad)

        scale = learn_in_rounds(rows, np.zeros((size, 1)), learn, rounds)[:, 0] / spread

        def worths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                worth = np.clip((_feature_rows(batch) - middle) @ scale, -60, 60)
                yield pa.record_batch([pa.array(np.floor(worth * 100).astype(np.int64)), batch["label"]], ["worth", "label"])

        found = rows.mapInArrow(worths, "worth long, label int").groupBy("worth", "label").count().orderBy("worth", "label").toPandas()
    worth, label, count = found["worth"].to_numpy() / 100, found["label"].to_numpy(), found["count"].to_numpy()
    level = 0.0
    for _ in range(200):
        chance = 1 / (1 + np.exp(-np.clip(worth + level, -30, 30)))
        wrong, slope = (count * (chance - label)).sum() / count.sum(), (count * chance * (1 - chance)).sum() / count.sum()
        level = float(np.clip(level - wrong / max(1e-3, slope) * 0.5, -30, 30))
    good = label == 1
    least = worth[good][np.searchsorted(np.cumsum(count[good]), (1 - keep) * counts[1], "right")]
    by_feature, by_pair = scale[: len(names)].tolist(), scale[len(names) :].tolist()
    return Ranking(dict(zip(names, by_feature)), by_pair, level - float(middle @ scale), float(1 / (1 + np.exp(-(least + level)))))


def score_quality(docs: DataFrame, ranking: Ranking | None, threshold: float = 0.3) -> DataFrame:
    """One row per row of `docs`: doc_id, score, predicted (score >= `threshold`), kept (score >= cut).

    A null text counts as empty; an empty text has the score of its features.
    Without a ranking every document scores 1 and is kept.
    """
    if ranking is None:
        return docs.select("doc_id", F.lit(1.0).alias("score"), F.lit(1).alias("predicted"), F.lit(True).alias("kept"))
    return ranking.score(docs.select("doc_id", "text")).select(
        "doc.doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), (F.col("score") >= ranking.cut).alias("kept")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fifth."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = in_fold("doc_id", 5, 0)
    scored = score_quality(docs, fit_ranking(docs.where(~held_out), labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "kept")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches the cut, with all their columns."""
    ranking = fit_ranking(docs, labels)
    if ranking is None:
        return docs
    return ranking.score(docs).where(F.col("score") >= ranking.cut).select("doc.*")
