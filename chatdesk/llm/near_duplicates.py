"""Group documents whose texts are nearly the same.

A text is the weighted set of its five-word shingles: how often each occurs
times how rare it is in the corpus.  Improved consistent weighted sampling
draws shingles so that two texts draw the same one as often as their weighted
Jaccard similarity says.  Texts that agree on a band of draws are candidates,
and candidates are compared in full.

No bucket is compared pair by pair.  Its members are first compared with the
member that shares the most buckets with others, the likely original.  Where
that leaves a bucket in several parts, as with many texts from one template,
its members are looked up by their rarest shingles: two texts that are alike
enough must share one of them, so no pair is lost and the template's own text
brings nobody together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdesk.llm.tables import read
from chatdesk.llm.words import blocks, mix, shingles, split_words
from chatdesk.operators.linked import linked_groups
from chatdesk.sources.storage import checkpoint_root, scratch_folder

WIDTH = 5
BANDS = 10
PER_BAND = 3
RARITY_BITS = 16
ORDER_BITS = 20
LEADERS = 16


def shingle_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, shingle hash and number of occurrences, sorted by text and hash."""
    words = split_words(texts)
    hashes, at = shingles(words, WIDTH, len(texts))
    rows = words.row[at]
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])])[: len(rows)])
    return rows[first], hashes[first], np.diff(np.append(first, len(rows)))


def count_documents(docs: DataFrame, bits: int) -> np.ndarray:
    """How many documents have a shingle whose hash begins with given bits, for all 2**bits beginnings."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for _, texts in blocks(batch["text"].to_pylist()):
                np.add.at(total, (shingle_counts(texts)[1] >> np.uint64(64 - bits)).astype(np.int64), 1)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["entry", "docs"])

    found = docs.select("text").mapInArrow(count, "entry long, docs long").groupBy("entry").agg(F.sum("docs").alias("docs")).toArrow()
    seen = np.zeros(1 << bits)
    seen[found["entry"].to_numpy()] = found["docs"].to_numpy()
    return seen


def fit_rarity(docs: DataFrame) -> np.ndarray:
    """Weight of a shingle by the leading bits of its hash, from how many documents have such shingles.

    All documents are counted, into a table of fixed size.  What an average
    entry holds by chance is subtracted, so only shingles that are truly common
    weigh less.  The fourth root keeps that mild: the text of a large group of
    copies is common too, and must still outweigh the few words edited in each.
    """
    seen = count_documents(docs, RARITY_BITS)
    chance = np.median(seen)
    extra = np.where(seen > chance + 6 * np.sqrt(chance) + 1, seen - chance, 1.0)
    return np.log1p(max(1, docs.count()) / extra) ** 0.25


def weights(hashes: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return counts * rarity[(hashes >> np.uint64(64 - RARITY_BITS)).astype(np.int64)]


def bands(texts: list[str], rarity: np.ndarray, seed: int = 5) -> np.ndarray:
    """One row of band hashes per text; 0 in all of them for a text without words.

    For draw k, a shingle's step, offset and race time come from tables of 65,536
    random values that its hash points into; the smallest race time wins.
    """
    rng = np.random.default_rng(seed)
    step = rng.gamma(2, 1, 1 << 16).astype(np.float32)
    time = np.log(rng.gamma(2, 1, 1 << 16)).astype(np.float32)
    factors = rng.integers(1, 1 << 63, BANDS * PER_BAND, np.uint64) * np.uint64(2) + np.uint64(1)
    rows, hashes, counts = shingle_counts(texts)
    found = np.zeros((len(texts), BANDS), np.uint64)
    if not len(rows):
        return found
    log_weight = np.log(weights(hashes, counts, rarity)).astype(np.float32)
    starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    sizes = np.diff(np.append(starts, len(rows)))
    low = np.uint64(0xFFFF)
    for k, factor in enumerate(factors):
        x = hashes * factor
        r = step[x >> np.uint64(48)]
        offset = ((x >> np.uint64(16)) & low).astype(np.float32) / np.float32(65536)
        level = np.floor(log_weight / r + offset)
        race = time[(x >> np.uint64(32)) & low] - r * (level - offset + 1)
        winners = np.flatnonzero(race == np.repeat(np.minimum.reduceat(race, starts), sizes))
        winners = winners[np.searchsorted(winners, starts)]
        drawn = mix(hashes[winners] + level[winners].astype(np.int64).astype(np.uint64))
        band = found[rows[starts], k // PER_BAND]
        found[rows[starts], k // PER_BAND] = mix(band + drawn + np.uint64(k + 1))
    return found


def similarities(first: list[str], second: list[str], rarity: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts; 0 if neither has words."""
    sides = [shingle_counts(first), shingle_counts(second)]
    rows, hashes = (np.concatenate([s[k] for s in sides]) for k in (0, 1))
    weight = np.concatenate([weights(h, c, rarity) for _, h, c in sides])
    order = np.lexsort((hashes, rows))
    rows, hashes, weight = rows[order], hashes[order], weight[order]
    same = np.flatnonzero((rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1]))
    total = np.bincount(rows, weight, len(first))
    shared = np.bincount(rows[same], np.minimum(weight[same], weight[same + 1]), len(first))
    return shared / np.maximum(total - shared, 1e-9)


def _signatures(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch["text"].to_pylist()):
                digests = [hashlib.blake2b(t.encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in texts]
                found = list(bands(texts, rarity).view(np.int64))
                yield pa.record_batch(
                    [batch["doc_id"].slice(first, len(texts)), pa.array(digests, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                    ["doc_id", "digest", "bands"],
                )

    return docs.mapInArrow(sign, "doc_id long, digest binary, bands array<bigint>")


def _linked(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray, least: float) -> DataFrame:
    """The pairs (a, b) whose texts are at least `least` alike."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            second = batch["b_text"].to_pylist()
            for first, texts in blocks(batch["a_text"].to_pylist()):
                alike = similarities(texts, second[first : first + len(texts)], rarity) >= least
                yield batch.slice(first, len(texts)).select(["a", "b"]).filter(pa.array(alike))

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"{name}_text"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long")


def _rare_shingles(texts: DataFrame, rarity: np.ndarray, least: float) -> DataFrame:
    """The rarest shingles of every text, of which a text at least `least` alike has one.

    `total` is the text's weight and `rest` that of the shingle and all more
    common ones, which bounds what two texts share if it is their first common
    one.  The smaller text of a pair has it among those that `lead`.
    """
    spread = count_documents(texts, ORDER_BITS).astype(np.int32)
    names = ["shingle", "doc_id", "total", "rest", "leads"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for first, own in blocks(batch["text"].to_pylist()):
                rows, hashes, counts = shingle_counts(own)
                weight = weights(hashes, counts, rarity)
                common = spread[(hashes >> np.uint64(64 - ORDER_BITS)).astype(np.int64)]
                order = np.lexsort((hashes, common, rows))
                hashes, weight, common = hashes[order], weight[order], common[order]
                total = np.bincount(rows, weight, len(own))
                until = np.cumsum(weight) - weight
                rest = total[rows] - (until - until[np.searchsorted(rows, rows)])
                bound = rest * (1 + 1e-6) / total[rows]
                kept = np.flatnonzero((common > 1) & (bound >= least))
                yield pa.record_batch([
                    hashes[kept].view(np.int64), ids[first + rows[kept]], total[rows[kept]], rest[kept],
                    pa.array(bound[kept] >= 2 * least / (1 + least)),
                ], names)

    found = texts.select("doc_id", "text").mapInArrow(find, "shingle long, doc_id long, total double, rest double, leads boolean")
    shared = found.groupBy("shingle").agg(F.count("*").alias("n"), F.max("leads").alias("led")).where("n > 1 and led")
    return found.join(shared.select("shingle"), "shingle")


def _with_roots(table: DataFrame, links: DataFrame) -> DataFrame:
    """Add the smallest id that links lead to from each row's doc_id."""
    roots = linked_groups(links).toDF("doc_id", "root")
    return table.join(roots, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))


def _links_in_parts(posts: DataFrame, links: DataFrame, texts: DataFrame, rarity: np.ndarray, least: float) -> DataFrame:
    """`links` and those missing between members of a bucket that are not linked, even by way of others.

    Texts that lead are compared with all larger ones that share a rare shingle.
    Where many share one, a few lead at first and more in every round, as their
    links often join most of the others.
    """
    placed = _with_roots(posts, links)
    parts = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    apart = placed.join(parts, "bucket", "left_semi").select("doc_id").distinct()
    entries = _rare_shingles(texts.join(apart, "doc_id", "left_semi"), rarity, least).checkpoint()
    waiting, leaders = entries.where("leads").select("shingle", "doc_id"), LEADERS
    while not waiting.isEmpty():
        now = _with_roots(entries, links).checkpoint()
        parts = now.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        waiting = waiting.join(parts, "shingle", "left_semi")
        slots = waiting.groupBy("shingle", F.pmod(F.xxhash64("doc_id"), F.lit(leaders)).alias("slot")).agg(F.min("doc_id").alias("leader"))
        few = waiting.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") <= leaders).select("shingle")
        chosen = waiting.join(few, "shingle", "left_semi").unionAll(
            slots.join(few, "shingle", "left_anti").select("shingle", F.col("leader").alias("doc_id"))
        ).checkpoint()
        a, b = now.join(chosen, ["shingle", "doc_id"], "left_semi").alias("a"), now.alias("b")
        both = F.col("a.total") + F.col("b.total")
        pairs = a.join(b, (
            (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.root") != F.col("b.root"))
            & (F.struct("a.total", "a.doc_id") < F.struct("b.total", "b.doc_id"))
            & (F.least("a.rest", "b.rest") * (1 + 1e-6) >= both * (least / (1 + least)))
        )).select(F.greatest("a.doc_id", "b.doc_id").alias("a"), F.least("a.doc_id", "b.doc_id").alias("b")).distinct()
        links = links.unionAll(_linked(pairs, texts, rarity, least)).distinct().checkpoint()
        waiting = waiting.join(chosen, ["shingle", "doc_id"], "left_anti").checkpoint()
        leaders *= LEADERS
    return links


def near_duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per distinct id: doc_id, class_id (smallest id of its class), class_size and links.

    Texts at least `least` alike are in one class, and so are chains of such
    texts.  `links` counts the links found to other texts.  A null text counts as
    empty, and empty texts are copies of each other.  Rows without an id are
    left out; rows that share an id belong to one class.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rarity = fit_rarity(docs)
    signed = _signatures(docs, rarity).checkpoint()
    originals = signed.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands"))
    posts = (
        originals.select(F.col("first_id").alias("doc_id"), F.posexplode("bands").alias("band", "value"))
        .where("value != 0")
        .select("doc_id", F.xxhash64("band", "value").alias("bucket"))
    )
    shared = posts.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    posts = posts.join(shared, "bucket")
    reach = posts.groupBy("doc_id").agg(F.sum("members").alias("reach"))
    posts = posts.join(reach, "doc_id").checkpoint()
    hubs = posts.groupBy("bucket").agg(F.max(F.struct("reach", (-F.col("doc_id")).alias("minus"))).alias("top"))
    hubbed = posts.join(hubs.select("bucket", (-F.col("top.minus")).alias("hub")), "bucket").where("doc_id != hub")
    to_hub = hubbed.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    with scratch_folder(spark, "near-duplicates") as involved:
        docs.join(reach.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).write.parquet(involved)
        texts = spark.read.parquet(involved)
        links = _linked(to_hub, texts, rarity, least).checkpoint()
        links = _links_in_parts(hubbed.select("bucket", "doc_id"), links, texts, rarity, least)

    copies = signed.join(originals.select("digest", "first_id"), "digest").select("doc_id", "first_id")
    roots = linked_groups(links.unionAll(copies.groupBy("doc_id").agg(F.max("first_id").alias("a"), F.min("first_id").alias("b")).select("a", "b"))).toDF("id", "root")
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    classes = (
        copies.groupBy("doc_id").agg(F.min("first_id").alias("id"))
        .join(roots, "id", "left").join(degree, "id", "left")
        .select("doc_id", F.coalesce("root", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return classes.join(sizes, "class_id").select("doc_id", "class_id", "class_size", "links")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of nearly equal texts of every document."""
    return near_duplicate_classes(read(spark, data_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each class, the one with the smallest id stays."""
    repeated = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)
