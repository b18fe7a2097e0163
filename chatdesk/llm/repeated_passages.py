"""Find passages that occur in more than one document, though nothing else in them is alike.

For a random order of all five-word shingles, every stretch of text has a
smallest shingle.  The stretches that share it form one compact window: the
node of a Cartesian tree over the text, from the last smaller shingle before to
the next smaller one after.  So few windows stand for all stretches of at least
50 words.  Where windows of two orders overlap in such a stretch, their two
smallest shingles are its signature.  A passage that two documents share has the
same signatures in both; a phrase has them only if it holds both shingles.

Only signatures, ids and a short code of each stretch are shuffled.  A document is
then compared, word by word, with the first document that has one of its
signatures, with the one before, and with the first that has the very same stretch.
Its text travels packed to each of them, which takes a third less disk.  So every document meets the first one that has a passage of it word for word; for
edited passages, signatures are likely, not certain, to meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatdesk.llm.tables import read
from chatdesk.llm.words import blocks, mix, shingles, split_words

WIDTH = 5
PAIRS_OF_ORDERS = 2
WORDS = 50
EDIT_GAP = 2 * WIDTH


def _nearest_smaller(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Index of the nearest earlier entry of the same row with a smaller value, or -1."""
    found = np.arange(len(values)) - 1
    found[np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))[: len(found)]] = -1
    while True:
        at = np.flatnonzero((found >= 0) & (values[found] > values))
        if not len(at):
            return found
        found[at] = found[found[at]]


def compact_windows(hashes: np.ndarray, rows: np.ndarray, least: int) -> np.ndarray:
    """Columns centre, left and right of all windows of at least `least` shingles, within rows.

    The centre is the first smallest shingle between left and right, both
    included.  A shingle that repeats within `least` places has one window.
    """
    n = len(hashes)
    if n < least:
        return np.zeros((0, 3), np.int64)
    bits = np.uint64(n.bit_length())
    packed = (hashes >> bits << bits) | np.arange(n, dtype=np.uint64)
    low, size = packed, 1
    while 2 * size <= least:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    if size < least:
        low = np.minimum(low[: n - least + 1], low[least - size :])
    low = low[rows[: n - least + 1] == rows[least - 1 :]]
    centre = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    centre = centre[np.concatenate([[True], centre[1:] != centre[:-1]])[: len(centre)]]
    own, values = rows[centre], packed[centre]
    first = np.searchsorted(rows, own)
    last = np.searchsorted(rows, own, "right") - 1
    before = _nearest_smaller(values, own)
    after = len(centre) - 1 - _nearest_smaller(values[::-1], own[::-1])[::-1]
    left = np.where(before >= 0, centre[before] + 1, first)
    right = np.where(after < len(centre), centre[np.minimum(after, len(centre) - 1)] - 1, last)
    again = np.zeros(len(centre), bool)
    again[1:] = (hashes[centre[1:]] == hashes[centre[:-1]]) & (own[1:] == own[:-1]) & (np.diff(centre) < least)
    return np.stack([centre, left, right], 1)[~again]


def signatures(shingles: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First shingle and signature of every stretch of `WORDS` words, once for each pair of overlapping windows.

    There are `PAIRS_OF_ORDERS` independent pairs of orders.
    """
    least = WORDS - WIDTH + 1
    for turn in range(PAIRS_OF_ORDERS):
        sides = []
        begins = np.zeros(len(shingles) + 1, bool)
        for order in (mix(shingles + np.uint64(2 * turn + k + 1)) for k in range(2)):
            centre, left, _ = compact_windows(order, rows, least).T
            # A window stands for the stretches that begin from here on.
            first = np.maximum(left, centre - least + 1)
            begins[first] = True
            sides.append((first, order[centre]))
        at = np.flatnonzero(begins)
        if len(at):
            a, b = (values[np.searchsorted(first, at, "right") - 1] for first, values in sides)
            yield at, mix(a + mix(b + np.uint64(turn)))


def stretch_codes(shingles: np.ndarray, rows: np.ndarray, at: np.ndarray) -> pa.Array:
    """For each place in `at`, the codes of all stretches of `WORDS` words that begin from there to the next place."""
    least = WORDS - WIDTH + 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    starts = np.flatnonzero(rows[: len(rows) - least + 1] == rows[least - 1 :])
    codes = (mix(total[starts + least] - total[starts]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    offsets = np.append(np.searchsorted(starts, at), len(starts)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes))


def _signed(docs: DataFrame) -> DataFrame:
    """The signatures of every document; those of the first pair of orders have the codes of their stretches."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for first, texts in blocks(batch["text"].to_pylist()):
                words = split_words(texts)
                found, at = shingles(words, WIDTH, len(texts))
                rows = words.row[at]
                for turn, (begins, keys) in enumerate(signatures(found, rows)):
                    codes = pa.nulls(len(begins), pa.list_(pa.int32())) if turn else stretch_codes(found, rows, begins)
                    yield pa.record_batch([keys.view(np.int64), ids[first + rows[begins]], codes], ["key", "doc_id", "codes"])

    return docs.mapInArrow(find, "key long, doc_id long, codes array<int>")


def _follow(at: np.ndarray, places: np.ndarray, own: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
    """The places with each match moved to where the one before it (`step` 1) or after it (-1) goes on, if it does.

    A shingle that the other text has more than once is so taken from the passage around it.
    """
    at, places = at[::step], places[::step].copy()
    offsets = places - at
    changes, k = np.flatnonzero(np.diff(offsets)) + 1, 1
    while (turn := np.searchsorted(changes, k)) < len(changes):
        k = changes[turn]
        size = 1
        while True:
            ahead = at[k : k + size] + offsets[k - 1]
            inside = (ahead >= 0) & (ahead < len(other))
            fits = inside & (other[np.where(inside, ahead, 0)] == own[at[k : k + size]])
            more = len(fits) if fits.all() else int(fits.argmin())
            offsets[k : k + more] = offsets[k - 1]
            k += more
            if more < size:
                break
            size *= 2
        k += 1
    return (at + offsets)[::step]


def shared_runs(own: np.ndarray, other: np.ndarray, least: float) -> list[tuple[int, int, int, int, float]]:
    """Passages of one text found in another: first and last shingle in either, and similarity.

    A run of shared shingles may be broken by edits of a word or two.  One that
    isn't found as a whole is cut where it goes on elsewhere in the other text, and
    each part is judged by itself.
    """
    if not len(own) or not len(other):
        return []
    order = np.argsort(other, kind="stable")
    place = np.searchsorted(other[order], own)
    there = order[np.minimum(place, len(order) - 1)]
    at = np.flatnonzero(other[there] == own)

    def judge(run: np.ndarray, places: np.ndarray) -> list[tuple[int, int, int, int, float]]:
        if not len(run) or run[-1] - run[0] + WIDTH < WORDS:
            return []
        near = places[np.abs(places - run - np.median(places - run)) <= max(EDIT_GAP, len(run) // 5)]
        if not len(near):
            return []
        here, match = own[run[0] : run[-1] + 1], other[near.min() : near.max() + 1]
        both = len(np.intersect1d(here, match))
        alike = both / (len(np.unique(here)) + len(np.unique(match)) - both)
        return [(int(run[0]), int(run[-1]), int(near.min()), int(near.max()), alike)] if alike >= least else []

    def judge_part(run: np.ndarray, places: np.ndarray) -> list[tuple[int, int, int, int, float]]:
        """A part that differs too much as a whole may still hold passages that are the same to the word."""
        whole = judge(run, places)
        if whole or len(run) <= WORDS - WIDTH:
            return whole
        cuts = np.flatnonzero((np.diff(run) != 1) | (np.diff(places) != 1)) + 1
        return [p for piece in zip(np.split(run, cuts), np.split(places, cuts)) for p in judge(*piece)]

    found = []
    for run in np.split(at, np.flatnonzero(np.diff(at) > EDIT_GAP) + 1):
        whole = judge(run, there[run])
        parts = set()
        if not whole and len(run) and run[-1] - run[0] + WIDTH >= WORDS:
            ahead, back = (_follow(run, there[run], own, other, step) for step in (1, -1))
            # Going both ways joins the halves of a passage whose ends the other text also has elsewhere.
            for places in (ahead, back, _follow(run, back, own, other, 1), _follow(run, ahead, own, other, -1)):
                cuts = np.flatnonzero(np.abs(np.diff(places - run)) > EDIT_GAP) + 1
                for part in zip(np.split(run, cuts), np.split(places, cuts)):
                    parts.update(judge_part(*part))
        found += whole
        for part in sorted(parts, key=lambda p: (p[0], -p[1])):
            if not found or part[1] > found[-1][1]:
                found.append(part)
    return found


def _packed(pairs: DataFrame) -> DataFrame:
    """The pairs with `text` compressed into `packed`, whose size as text is `size`."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            texts = [text.as_py().encode() for text in batch["text"]]
            packed = pa.array([codec.compress(text, asbytes=True) for text in texts], pa.binary())
            sizes = pa.array([len(text) for text in texts], pa.int64())
            yield pa.record_batch([batch["doc_id"], batch["first_id"], sizes, packed], ["doc_id", "first_id", "size", "packed"])

    return pairs.select("doc_id", "first_id", "text").mapInArrow(pack, "doc_id long, first_id long, size long, packed binary")


def repeated_passages(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per passage of at least 50 words that an earlier document has too.

    Columns: doc_id, start and end in code points, first_id (an earlier document
    that has the passage), first_start, first_end and similarity, the Jaccard
    similarity of the five-word shingles.  Null and
    short texts have no passages; rows without an id are left out, and rows that
    share an id count as one document, of which the first text by order is read.
    Repeats within one document are not reported.
    """
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    same = Window.partitionBy("key").orderBy("doc_id")
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = (
        _signed(docs)
        .select("*", F.first("doc_id").over(whole).alias("first"), F.last("doc_id").over(whole).alias("last"), F.lag("doc_id").over(same).alias("before"))
        .where("first != last")
    )
    verbatim = F.min("doc_id").over(Window.partitionBy("key", "code"))
    pairs = (
        shared.select("key", "doc_id", "first", "before", F.explode_outer("codes").alias("code"))
        .select("doc_id", "first", "before", verbatim.alias("verbatim"))
        .select("doc_id", F.explode(F.array("first", "before", "verbatim")).alias("first_id"))
        .where("first_id < doc_id").distinct()
    )
    texts = docs.groupBy("doc_id").agg(F.min("text").alias("text"))

    names = ["doc_id", "start", "end", "first_id", "first_start", "first_end", "similarity"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            held: dict[str, list] = {name: [] for name in names}
            last, known = None, None
            for row in range(batch.num_rows):
                doc_id, first_id = batch["doc_id"][row].as_py(), batch["first_id"][row].as_py()
                if first_id != last:
                    last, known = first_id, _shingled(batch["first_text"][row].as_py())
                text = codec.decompress(batch["packed"][row].as_buffer(), batch["size"][row].as_py(), asbytes=True)
                own = _shingled(text.decode())
                for a, b, c, d, alike in shared_runs(own[0], known[0], least):
                    spans = (own[1][a], own[2][b], known[1][c], known[2][d])
                    for name, value in zip(names, (doc_id, *spans[:2], first_id, *spans[2:], alike)):
                        held[name].append(value)
            yield pa.record_batch([pa.array(held[n], pa.float64() if n == "similarity" else pa.int64()) for n in names], names)

    firsts = texts.select(F.col("doc_id").alias("first_id"), F.col("text").alias("first_text"))
    both = _packed(pairs.join(texts, "doc_id")).join(firsts, "first_id")
    return both.select("doc_id", "first_id", "size", "packed", "first_text").mapInArrow(
        compare, "doc_id long, start long, end long, first_id long, first_start long, first_end long, similarity double"
    )


def _shingled(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of a text, and where each begins and ends."""
    words = split_words([text])
    hashes, at = shingles(words, WIDTH, 1)
    return hashes, words.start[at], words.end[np.minimum(at + WIDTH, len(words.end)) - 1]


def passages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share with an earlier one."""
    return repeated_passages(read(spark, data_dir, "documents"))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents without the passages that an earlier document has; `n_chars` follows the text."""
    spans = repeated_passages(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    text = F.col("text")
    kept = F.aggregate(
        "_spans", F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")),
        lambda done, span: F.struct(
            F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.greatest(F.lit(0), span["start"] - done["at"]).cast("int"))).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"),
        ),
        lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))),
    )
    cut = docs.join(spans, F.col("doc_id") == F.col("_id"), "left").withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(kept))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)
