"""Guess the language of a text with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  Three letters in a row are
bound into one vector by shifting each by its place and multiplying them, and a
text is the sum of its three-letter vectors.  A language's prototype is the
same sum over all its training texts; a text belongs to the prototype with the
largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdesk.llm.tables import in_fold, read
from chatdesk.llm.words import blocks, code_points, letter_table, mix

DIMS = 512
SYMBOLS = 64
UNKNOWN = "und"


def letter_vectors(seed: int = 11) -> np.ndarray:
    """One vector per symbol and place: letters outside a to z share 37 symbols by hash."""
    vectors = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMS))
    return np.stack([np.roll(vectors, 2 - place, axis=1) for place in range(3)])


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all three-symbol runs that hold a letter, and the index of each one's text.

    Letters are lower-cased; everything else is one blank, and runs of blanks count once.
    """
    codes = code_points("\n".join(t.lower() for t in texts) + "\n")
    rows = np.repeat(np.arange(len(texts)), [len(t.lower()) + 1 for t in texts])
    letters = letter_table()[codes]
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    codes, rows, letters = codes[keep], rows[keep], letters[keep]
    plain = (codes >= 97) & (codes <= 122)
    other = 27 + mix(codes.astype(np.uint64)) % np.uint64(SYMBOLS - 27)
    symbols = np.where(letters, np.where(plain, codes - 96, other), 0).astype(np.int64)
    if not len(symbols):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before = np.concatenate([[0], symbols[:-1]])
    after = np.concatenate([symbols[1:], [0]])
    centre = letters
    return ((before * SYMBOLS + symbols) * SYMBOLS + after)[centre], rows[centre]


def bundle(codes: np.ndarray, counts: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The sum of the vectors of the given three-symbol runs, each as often as it occurs."""
    bound = letters[0][codes // SYMBOLS**2] * letters[1][codes // SYMBOLS % SYMBOLS] * letters[2][codes % SYMBOLS]
    return counts.astype(np.float32) @ bound.astype(np.float32)


def fit_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """A unit prototype per language, over every row of `docs` (text, lang) that has one.

    Runs are counted where the texts lie; only the counts per language and run,
    at most 64**3 for each language, come together.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for first, texts in blocks(batch["text"].to_pylist()):
                codes, rows = trigrams(texts)
                own = langs[first : first + len(texts)]
                for lang in set(own):
                    held = total.setdefault(lang, np.zeros(SYMBOLS**3, np.int64))
                    held += np.bincount(codes[(own == lang)[rows]], minlength=SYMBOLS**3)
        for lang, held in total.items():
            at = np.flatnonzero(held)
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(held[at])], ["lang", "run", "times"])

    counts = (
        docs.where("lang is not null and text is not null").select("text", "lang")
        .mapInArrow(count, "lang string, run long, times long")
        .groupBy("lang", "run").agg(F.sum("times").alias("times")).toPandas()
    )
    letters, profiles = letter_vectors(), {}
    for lang, own in sorted(counts.groupby("lang")):
        vector = bundle(own["run"].to_numpy(), own["times"].to_numpy(), letters)
        if np.linalg.norm(vector):
            profiles[lang] = vector / np.linalg.norm(vector)
    return profiles


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """One row per row of `docs`: doc_id, lang_pred and score, the cosine with the nearest prototype.

    A text that is null or has no letter, or any text without prototypes, is
    `und` with score 0.  Ties go to the first language by name.
    """
    names = np.array([*profiles, UNKNOWN], object)
    prototypes = np.array([*profiles.values(), np.zeros(DIMS)], np.float32)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_vectors()
        for batch in batches:
            for first, texts in blocks(batch["text"].to_pylist()):
                codes, rows = trigrams(texts)
                ends = np.cumsum(np.bincount(rows, minlength=len(texts)))
                best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
                for i, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
                    if end > start:
                        vector = bundle(*np.unique(codes[start:end], return_counts=True), letters)
                        cosines = prototypes[:-1] @ vector / max(1e-9, np.linalg.norm(vector))
                        if len(cosines):
                            best[i], score[i] = cosines.argmax(), min(1.0, max(0.0, float(cosines.max())))
                yield pa.record_batch(
                    [batch["doc_id"].slice(first, len(texts)), pa.array(names[best], pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(nearest, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out quarter."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    found = predict_language(docs, fit_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
