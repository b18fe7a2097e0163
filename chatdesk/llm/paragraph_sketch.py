"""Compare versions of documents by invertible sketches of their paragraphs.

A paragraph is a line, cut after every 48 words; a text's first four words stand
alone, so that very short texts have more than one.  A paragraph's digest goes
into one cell in each of four rows, and a cell keeps the exclusive or of its
digests.  Subtracting the sketches of two versions cancels everything they share.
A cell left with one digest, which its check bits tell, gives that digest away.
Taking it out of its other cells frees more, until every paragraph that differs
is known.  Long texts are dealt over many small sketches by digest; one that
can't be emptied is tried again with more cells, and in the end its digests are
compared themselves.

Everything is column expressions, so no document leaves its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatdesk.llm.tables import read

PARAGRAPH = r"\A\S+(?:[^\S\n]+\S+){0,3}|\S+(?:[^\S\n]+\S+){0,47}"
ROWS = 4
ROW_BITS = 11
CHECK_BITS = 20
CHECK = (1 << CHECK_BITS) - 1
SIZES = (3, 6, 9)
PER_SKETCH = 8
MOST_ROUNDS = 16


def paragraph_digests(text: Column) -> Column:
    """The distinct paragraphs' digests: 44 bits of hash and 20 bits that check them."""
    hashes = F.transform(
        F.regexp_extract_all(text, F.lit(PARAGRAPH), 0), lambda p: F.xxhash64(p).bitwiseAND(F.lit(~CHECK))
    )
    return F.array_distinct(F.transform(hashes, lambda h: h.bitwiseOR(_check(h))))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest.bitwiseAND(F.lit(~CHECK))).bitwiseAND(F.lit(CHECK))


def _rows(bits: int) -> list[tuple[Column, Column]]:
    """For each row of 2**bits cells: the digest bits that choose the cell, and their value in each cell."""
    shifts = [CHECK_BITS + row * ROW_BITS for row in range(ROWS)]
    return [
        (F.lit(((1 << bits) - 1) << at), F.sequence(*[F.lit(n << at).cast("long") for n in (0, (1 << bits) - 1, 1)]))
        for at in shifts
    ]


def _toggle(cell: Column, mask: Column, value: Column, digests: Column) -> Column:
    """The cell after each digest that belongs there is added, or taken out if it was in."""
    return F.aggregate(
        digests, cell, lambda c, d: F.when(d.bitwiseAND(mask) == value, c.bitwiseXOR(d)).otherwise(c)
    )


def sketch(digests: Column, bits: int) -> Column:
    """Rows of cells, each the exclusive or of the digests that belong there."""

    def row(mask: Column, values: Column) -> Column:
        return F.transform(values, lambda value: _toggle(F.lit(0).cast("long"), mask, value, digests))

    return F.array(*[row(*r) for r in _rows(bits)])


def subtract(first: Column, second: Column) -> Column:
    return F.zip_with(first, second, lambda a, b: F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)))


def peel(cells: Column, bits: int) -> Column:
    """The digests in a sketch, or in the difference of two, and whatever cells couldn't be emptied."""

    def alone(cells: Column) -> Column:
        pure = F.filter(F.flatten(cells), lambda c: (c != 0) & (c.bitwiseAND(F.lit(CHECK)) == _check(c)))
        return F.array_distinct(pure)

    def taken_out(state: Column) -> Column:
        def row(k: int, mask: Column, values: Column) -> Column:
            return F.zip_with(state["cells"][k], values, lambda c, value: _toggle(c, mask, value, state["pure"]))

        rest = F.array(*[row(k, *r) for k, r in enumerate(_rows(bits))])
        return F.transform(F.array(rest), lambda c: _state(c, F.concat(state["found"], state["pure"]), alone(c)))[0]

    def _state(cells: Column, found: Column, pure: Column) -> Column:
        return F.struct(cells.alias("cells"), found.alias("found"), pure.alias("pure"))

    start = _state(cells, F.array().cast("array<bigint>"), alone(cells))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MOST_ROUNDS)), start,
        lambda state, _: F.when(F.size(state["pure"]) == 0, state).otherwise(taken_out(state)),
    )


def deal(digests: Column, bits: Column) -> Column:
    """2**bits lists of digests, by their leading bits, split in two steps so long texts stay cheap."""
    high = F.shiftright(bits, 1)

    def split(lists: Column, skip: Column, take: Column) -> Column:
        parts = F.sequence(F.lit(0), F.call_function("shiftleft", F.lit(1), take) - 1)
        return F.flatten(F.transform(lists, lambda own: F.transform(
            parts, lambda k: F.filter(own, lambda d: F.call_function(
                "shiftrightunsigned", F.shiftrightunsigned(F.call_function("shiftleft", d, skip), 1), F.lit(63) - take
            ) == k),
        )))

    return split(split(F.array(digests), F.lit(0), high), high, bits - high)


def sketch_bits(digests: Column) -> Column:
    """How many leading bits deal a text's digests, and as many of another version, over small sketches."""
    return F.least(F.lit(12), F.ceil(F.log2(F.greatest(F.lit(1.0), 2 * F.size(digests) / PER_SKETCH)))).cast("int")


def text_sketch(digests: Column, bits: Column) -> Column:
    """The small sketches that together stand for a text."""
    return F.transform(deal(digests, bits), lambda own: sketch(own, SIZES[0]))


def _is_left(state: Column) -> Column:
    """Whether a sketch has cells that couldn't be emptied."""
    return F.exists(F.flatten(state["cells"]), lambda c: c != 0)


def _larger(name: str, size: int, state: Column, k: Column) -> Column:
    """What a sketch of 2**size cells a row gives, if the state has cells that couldn't be emptied."""
    cells = subtract(sketch(F.col(f"{name}_own")[k], size), sketch(F.col(f"{name}_other")[k], size))
    return F.when(_is_left(state), peel(cells, size)).otherwise(state)


def _found(name: str, state: Column, k: Column) -> Column:
    """The digests that a sketch gave, or those that the dealt lists show if cells are left."""
    own, other = F.col(f"{name}_own")[k], F.col(f"{name}_other")[k]
    return F.when(_is_left(state), F.concat(F.array_except(own, other), F.array_except(other, own))).otherwise(state["found"])


def with_differences(table: DataFrame, name: str, own: str, other: str, bits: str, sketches: tuple[str, str]) -> DataFrame:
    """Add the digests that only one of two texts has, as a list for each small sketch.

    `own` and `other` name the texts' digests and `sketches` their sketches, dealt
    by `bits`.  The digests are looked at again only where a sketch must be larger.
    """
    table = table.withColumn(name, F.transform(
        F.zip_with(*sketches, subtract), lambda cells: peel(cells, SIZES[0])
    ))
    for size in SIZES[1:]:
        table = (
            table.withColumn(f"{name}_left", F.exists(name, _is_left))
            .withColumn(f"{name}_own", F.when(F.col(f"{name}_left"), deal(F.col(own), F.col(bits))))
            .withColumn(f"{name}_other", F.when(F.col(f"{name}_left"), deal(F.col(other), F.col(bits))))
            .withColumn(name, F.when(
                F.col(f"{name}_left"), F.transform(name, lambda state, k: _larger(name, size, state, k))
            ).otherwise(F.col(name)))
        )
    return table.withColumn(name, F.transform(name, lambda state, k: _found(name, state, k))).drop(
        *[f"{name}_{part}" for part in ("left", "own", "other")]
    )


def likeness(found: Column, first: Column, second: Column) -> Column:
    """Share of paragraphs, counted on both sides, that two texts have in common; 1 if neither has any."""
    apart = F.aggregate(found, F.lit(0), lambda n, digests: n + F.size(digests))
    total = F.size(first) + F.size(second)
    return F.when(total == 0, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), 1 - apart / total))


def fingerprint(sketches: Column) -> Column:
    """Hexadecimal digest of a text's sketches, equal for equal texts."""
    return F.lower(F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(k), sketches)), 16, "0") for k in (1, 2)]))


def _range_of(value: Column, cuts: list[int]) -> Column:
    """How many of the sorted cuts are not above the value, found by blocks of cuts; 0 for null."""
    block = int(len(cuts) ** 0.5) + 1
    reached = lambda found: F.size(F.filter(found, lambda cut: cut <= value))
    numbers = lambda found: F.expr(f"array({', '.join(f'{x}L' for x in found)})")
    whole = reached(numbers(cuts[block - 1 :: block])) * block if len(cuts) >= block else F.lit(0)
    return F.greatest(F.lit(0), F.coalesce(whole + reached(F.slice(numbers(cuts), whole + 1, block)), F.lit(0)))


def with_next_text(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """doc_id, text (null: empty) and the text of the next document by doc_id, the first following the last.

    Ids are cut into ranges of about equal size.  Each range is ordered by itself,
    and its last document gets the first one of the next range.  Rows that repeat
    an id follow each other by text.  By default there are eight ranges for each
    of the session's shuffle partitions.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = ranges or 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = ", ".join(str(k / ranges) for k in range(1, ranges)) or "0.5"
    cuts = docs.agg(F.expr(f"percentile_approx(doc_id, array({shares}), {20 * ranges})")).first()[0]
    placed = docs.withColumn("range", _range_of(F.col("doc_id"), sorted(set(cuts or [0]))))
    by_id = Window.partitionBy("range").orderBy("doc_id", "text")
    in_turn = Window.orderBy("range")
    heads = placed.groupBy("range").agg(F.min("doc_id").alias("first_id"))
    heads = heads.select(
        F.lead("range").over(in_turn).alias("from_range"), F.col("range").alias("before"),
        F.first("range").over(in_turn).alias("first_range"),
    ).select(F.coalesce("from_range", "first_range").alias("from_range"), "before")
    first_texts = placed.join(
        F.broadcast(placed.groupBy("range").agg(F.min(F.struct("doc_id")).alias("head"))), "range"
    ).where(F.col("doc_id").eqNullSafe(F.col("head.doc_id"))).groupBy("range").agg(F.min("text").alias("head_text"))
    after = heads.join(first_texts, F.col("from_range") == F.col("range")).select(F.col("before").alias("range"), "head_text")
    return (
        placed.withColumn("next_text", F.lead("text").over(by_id))
        .join(F.broadcast(after), "range")
        .select("doc_id", "text", F.coalesce("next_text", "head_text").alias("next_text"))
    )


def version_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a version whose second half comes from the next one.

    `near_edited` and `near_next` say how alike the document's sketch is to that
    of the edited version and of the next document.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    digests = with_next_text(read(spark, data_dir, "documents")).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        paragraph_digests(F.col("text")).alias("own"), paragraph_digests(edited).alias("edited"),
        paragraph_digests(F.col("next_text")).alias("next"),
    )
    sketches = digests.select(
        "*", sketch_bits(F.col("own")).alias("bits"), sketch_bits(F.col("edited")).alias("edited_bits")
    ).select(
        "*", text_sketch(F.col("own"), F.col("bits")).alias("own_sketch"),
        text_sketch(F.col("edited"), F.col("edited_bits")).alias("edited_sketch"),
    )
    compared = sketches.withColumn("next_bits", sketch_bits(F.col("next")))
    for other in ("edited", "next"):
        bits = f"{other}_deal"
        compared = compared.withColumn(bits, F.greatest("bits", f"{other}_bits"))
        for text in ("own", other):
            again = text_sketch(F.col(text), F.col(bits))
            known = F.when(F.col(bits) == F.col("bits" if text == "own" else "edited_bits"), F.col(f"{text}_sketch")).otherwise(again) if text != "next" else again
            compared = compared.withColumn(f"{other}_cells_{text}", known)
        compared = with_differences(compared, f"{other}_apart", "own", other, bits, (f"{other}_cells_own", f"{other}_cells_{other}"))
    near = lambda other: likeness(F.col(f"{other}_apart"), F.col("own"), F.col(other))
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own_sketch")).alias("fingerprint"),
        fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"), near("edited").alias("near_edited"),
        near("next").alias("near_next"),
    )
