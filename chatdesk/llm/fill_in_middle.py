"""Rearrange texts so that a model learns to fill in a missing middle.

A text is a series of units, lines by default.  One match of the repeated unit
over the whole text keeps where each repetition ended, so a single lookup gives
the number of units and both places to cut.  Which units are cut, and the order
of the parts, follow from a hash of the document's id, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdesk.llm.tables import read

LINES = r"[^\n]*+\n|[^\n]++"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


@dataclass(frozen=True)
class Layout:
    """How texts are rearranged.

    `share` percent of the texts are cut, and of these `suffix_first` percent
    start with the suffix.  `unit` must match every text as a whole when
    repeated.  The markers announce prefix, suffix and middle.
    """

    seed: int = 7
    share: int = 100
    suffix_first: int = 50
    unit: str = LINES
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def _draws(seed: int, doc_id: object) -> list[int]:
    """Four independent 32-bit numbers that depend on the seed and the id alone."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def rearrange(doc_id: object, text: str, layout: Layout, units: regex.Pattern) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, lengths of prefix and middle, and the rearranged text."""
    ends = [0, *units.fullmatch(text).ends(1)]
    first, second, cut, order = _draws(layout.seed, doc_id)
    markers = (layout.prefix, layout.suffix, layout.middle)
    if not text or cut % 100 >= layout.share or any(m in text for m in markers):
        return len(ends) - 1, PLAIN, None, None, text
    start, stop = sorted((ends[first % len(ends)], ends[second % len(ends)]))
    prefix, middle, suffix = layout.prefix + text[:start], layout.middle + text[start:stop], layout.suffix + text[stop:]
    suffix_first = order % 100 < layout.suffix_first
    parts = (suffix, prefix, middle) if suffix_first else (prefix, suffix, middle)
    return len(ends) - 1, SUFFIX_FIRST if suffix_first else PREFIX_FIRST, start, stop - start, "".join(parts)


def fill_in_middle(docs: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """One row per row of `docs`: doc_id, n, form, prefix_chars, middle_chars and output.

    `n` counts the units.  A text stays plain, with null lengths, if it is empty
    or holds a marker.  A null text counts as empty; a null id draws like an empty
    one.  Rows that share an id are cut after the same share of their units.
    """
    names = ["n", "form", "prefix_chars", "middle_chars", "output"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = regex.compile(f"({layout.unit})*+")
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            found = [rearrange(i, t or "", layout, units) for i, t in zip(ids, texts)]
            columns = zip(*found) if found else [()] * len(names)
            yield pa.record_batch(
                [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", *names]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column, form: Column, layout: Layout = Layout()) -> Column:
    """The text that a rearranged one was made from.

    Each marker occurs once, so plain searches for it find the parts.
    """
    before = lambda text, marker: F.substring_index(text, marker, 1)
    after = lambda text, marker: F.substring_index(text, marker, -1)
    prefix_first = F.concat(
        after(before(output, layout.suffix), layout.prefix),
        after(output, layout.middle),
        before(after(output, layout.suffix), layout.middle),
    )
    suffix_first = F.concat(
        F.replace(after(output, layout.prefix), F.lit(layout.middle), F.lit("")),
        after(before(output, layout.prefix), layout.suffix),
    )
    return F.when(form == PREFIX_FIRST, prefix_first).when(form == SUFFIX_FIRST, suffix_first).otherwise(output)


def middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut, with digests of the new text and of the one restored from it."""
    rows = fill_in_middle(read(spark, data_dir, "documents"))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
