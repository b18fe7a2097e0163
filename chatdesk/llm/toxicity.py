"""Find toxic documents with a small convolutional text classifier.

A word is the sum of two hashed embeddings, of the whole word and of its first
letters, so unseen word forms share what their stem has taught.  Filters over
one, two and three words slide over the whole text; the strongest response of
each filter decides, so one insult in a long text counts as much as in a short
one.  Every labelled document takes part in training: tasks learn from their own
documents, and their models are averaged after each pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdesk.llm.tables import in_fold, read
from chatdesk.llm.training import add_up, learn_in_rounds, with_label
from chatdesk.llm.words import blocks, split_words
from chatdesk.sources.storage import scratch_folder

BUCKET_BITS = 16
WIDTHS = (1, 2, 3)
PAD = len(WIDTHS) - 1
STEM = 5
DIMS = 8
FILTERS = 4


@dataclass
class ConvText:
    """Hashed embeddings, one filter bank per width and a logistic output."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray
    thresholds: dict[str, float]

    def responses(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The vectors of all words, and each filter's response at every place.

        `starts` are where texts begin; each text ends in `PAD` places without a word.
        """
        vectors = self.embedding[ids[0]] + self.embedding[ids[1]]
        found = []
        for width, bank in zip(WIDTHS, self.filters):
            out = vectors @ bank[0]
            for i in range(1, width):
                out[:-i] += vectors[i:] @ bank[i]
            found.append(out)
        return vectors, found

    def score(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        pooled = [np.maximum.reduceat(out, starts, axis=0) for out in self.responses(ids, starts)[1]]
        return _sigmoid(np.maximum(np.hstack(pooled), 0) @ self.output + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_ids(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of each word and of its stem, and where each text starts.

    Row 0 is the empty word that fills the end of every text.
    """
    words = split_words([t.lower() for t in texts], letters=True, prefix=STEM)
    per_text = np.bincount(words.row, minlength=len(texts)) + PAD
    starts = np.cumsum(per_text) - per_text
    ids = np.zeros((2, int(per_text.sum())), np.int32)
    at = np.arange(len(words.row)) + PAD * words.row
    shift = np.uint64(64 - BUCKET_BITS)
    ids[0, at] = np.maximum(1, words.hash >> shift)
    ids[1, at] = np.maximum(1, (words.prefix * np.uint64(0xC2B2AE3D27D4EB4F)) >> shift)
    return ids, starts


def _parts(matrix: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Views of one matrix as embedding, filter banks, output and bias."""
    at, banks = 1 << BUCKET_BITS, []
    for width in WIDTHS:
        banks.append(matrix[at : at + width * FILTERS].reshape(width, FILTERS, DIMS).transpose(0, 2, 1))
        at += width * FILTERS
    last = matrix[at:].reshape(-1)
    return matrix[: 1 << BUCKET_BITS], banks, last[: FILTERS * len(WIDTHS)], last[FILTERS * len(WIDTHS) :][:1]


def _untrained(toxic: np.ndarray, seen: np.ndarray, share: float, seed: int = 7) -> np.ndarray:
    """Weights to start from, and below them the squared slopes so far.

    The first coordinate of a word starts as its smoothed log-odds among all
    labelled texts; the rest starts at random.
    """
    rng = np.random.default_rng(seed)
    rows = (1 << BUCKET_BITS) + FILTERS * sum(WIDTHS) + -(-(FILTERS * len(WIDTHS) + 1) // DIMS)
    state = np.zeros((2 * rows, DIMS))
    embedding, banks, output, bias = _parts(state[:rows])
    embedding[:] = rng.normal(0, 0.05, embedding.shape)
    embedding[:, 0] = np.log((toxic + 40 * share) / ((seen + 40) * share))
    embedding[0] = 0
    for bank in banks:
        bank[:] = rng.normal(0, 0.2, bank.shape)
        bank[:, 0] = np.abs(bank[:, 0]) + 0.2
    output[:], bias[:] = 0.1, -1.0
    state[rows:] = 1e-6
    return state


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16).reshape(2, -1) for x in batch["ids"].to_pylist()]


def _learn(state: np.ndarray, rows: pa.RecordBatch, batch: int = 32) -> None:
    """Gradient steps on the shuffled texts of `rows`."""
    ids, labels = _texts(rows), rows["label"].to_numpy()
    half = len(state) // 2
    embedding, banks, output, bias = _parts(state[:half])
    model = ConvText(embedding, banks, output, bias, {})
    rates = _parts(state[half:])
    rates = [rates[0], *rates[1], rates[2]]

    def step(k: int, value: np.ndarray, slope: np.ndarray, at=...) -> None:
        rates[k][at] += slope**2
        value[at] -= 0.05 * slope / np.sqrt(rates[k][at])

    order = np.random.default_rng(len(ids)).permutation(len(ids))
    for first in range(0, len(order), batch):
        chosen = order[first : first + batch]
        sizes = np.array([ids[i].shape[1] for i in chosen])
        starts = np.cumsum(sizes) - sizes
        words = np.hstack([ids[i] for i in chosen])
        vectors, found = model.responses(words, starts)
        peaks = [np.array([out[s : s + n].argmax(0) + s for s, n in zip(starts, sizes)]) for out in found]
        pooled = np.hstack([np.take_along_axis(out, peak, 0) for out, peak in zip(found, peaks)])
        active = np.maximum(pooled, 0)
        error = (_sigmoid(active @ output + bias) - labels[chosen]) / len(chosen)
        back = error[:, None] * output * (pooled > 0)
        places, slopes = [], []
        for k, (width, bank, peak) in enumerate(zip(WIDTHS, banks, peaks)):
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            slope = np.zeros(bank.shape)
            for i in range(width):
                at = np.minimum(peak + i, len(vectors) - 1)
                slope[i] = np.einsum("bfd,bf->df", vectors[at], own)
                places.append(at.ravel())
                slopes.append((own[:, :, None] * bank[i].T).reshape(-1, DIMS))
            step(k + 1, bank, slope + 1e-4 * bank)
        step(len(rates) - 1, output, active.T @ error + 1e-4 * output)
        bias -= error.sum()
        at, slopes = np.concatenate(places), np.vstack(slopes)
        for own in words:
            touched, inverse = np.unique(own[at], return_inverse=True)
            total = np.zeros((len(touched), DIMS))
            np.add.at(total, inverse, slopes)
            total[touched == 0] = 0
            step(0, embedding, total, touched)


def _threshold(scores: np.ndarray, toxic: np.ndarray, count: np.ndarray) -> float:
    """The cut with the best F1, half way to the next score below it; 0.5 without both labels.

    `toxic` of the `count` texts with each of the distinct `scores` are toxic.
    """
    if not 0 < toxic.sum() < count.sum():
        return 0.5
    order = np.argsort(-scores)
    hits, taken = np.cumsum(toxic[order]), np.cumsum(count[order])
    best = int(np.argmax(2 * hits / (taken + toxic.sum())))
    below = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((scores[order[best]] + below) / 2)


def _thresholds(rows: DataFrame, model: ConvText) -> dict[str, float]:
    """The best cut of each language, from the scores of all labelled texts in steps of 0.001."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([model.score(words, np.zeros(1, np.int64))[0] for words in _texts(batch)], float)
            yield pa.record_batch([batch["lang"], pa.array(found.round(3)), batch["label"]], ["lang", "score", "label"])

    found = (
        rows.mapInArrow(scores, "lang string, score double, label int")
        .groupBy("lang", "score").agg(F.sum("label").alias("toxic"), F.count("*").alias("count")).toPandas()
    )
    return {lang: _threshold(*(own[c].to_numpy() for c in ("score", "toxic", "count"))) for lang, own in found.groupby("lang")}


def fit_toxicity(docs: DataFrame, labels: DataFrame, epochs: int = 4) -> ConvText | None:
    """Train on every labelled document; None unless both labels occur.

    `docs` has doc_id, text and lang, `labels` has doc_id and toxic.
    """

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch["text"].to_pylist()):
                part = batch.slice(first, len(texts))
                found, starts = word_ids(texts)
                words = [x.tobytes() for x in np.split(found.astype(np.uint16), starts[1:], axis=1)]
                yield pa.record_batch([part["doc_id"], pa.array(words, pa.binary()), part["lang"]], ["doc_id", "ids", "lang"])

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Toxic texts and all texts with each word or stem; row 0, which no word has, counts all texts."""
        found = np.zeros((1 << BUCKET_BITS, 2))
        for batch in batches:
            for words, label in zip(_texts(batch), batch["label"].to_pylist()):
                for own in words:
                    found[np.unique(own)] += label, 1
        return found

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    # Word ids are half as long as the texts, so they are joined to the labels instead of those.
    texts = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")).mapInArrow(ids, f"doc_id {doc_id}, ids binary, lang string")
    with scratch_folder(docs.sparkSession, "toxicity") as folder:
        with_label(texts, labels, "toxic").select("ids", "label", "lang").write.parquet(folder)
        rows = docs.sparkSession.read.parquet(folder)
        toxic, seen = add_up(rows, count, (1 << BUCKET_BITS, 2))[0].T
        if not 0 < toxic[0] < seen[0]:
            return None
        state = learn_in_rounds(rows, _untrained(toxic, seen, toxic[0] / seen[0]), _learn, epochs)
        model = ConvText(*_parts(state[: len(state) // 2].astype(np.float32)), {})
        model.thresholds = _thresholds(rows, model)
    return model


def score_toxicity(docs: DataFrame, model: ConvText | None, threshold: float = 0.3) -> DataFrame:
    """One row per row of `docs`: doc_id, score, predicted (score >= `threshold`) and flagged.

    `flagged` compares the score with the threshold calibrated for the document's
    language, or with `threshold` for languages without labelled texts.  The
    language never changes a score.  Null and empty texts get the score of a
    text without words.  Without a model every score is 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"), F.lit(False).alias("flagged"))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch["text"].to_pylist()):
                part = batch.slice(first, len(texts))
                found = model.score(*word_ids(texts)).astype(np.float64)
                cut = np.array([model.thresholds.get(lang or "", threshold) for lang in part["lang"].to_pylist()])
                yield pa.record_batch(
                    [part["doc_id"], pa.array(found), pa.array((found >= threshold).astype(np.int32)), pa.array(found >= cut)],
                    ["doc_id", "score", "predicted", "flagged"],
                )

    return docs.select("doc_id", "text", "lang").mapInArrow(
        scores, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, predicted int, flagged boolean"
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out quarter."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = in_fold("doc_id", 4, 2)
    scored = score_toxicity(docs, fit_toxicity(docs.where(~held_out), labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "flagged")
