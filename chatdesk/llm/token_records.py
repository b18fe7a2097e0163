"""Tokenize documents into binary record files that can be read in any order.

Each document's ids are one record: its length, a masked checksum of the length,
the ids, and a masked checksum of those, as in TFRecord files.  A separate index,
a Parquet table, knows where every record lies, so a training job can shuffle
the index and fetch records as it needs them.  The index also is what makes a
record count: a task that is lost and runs again writes a new file, and nothing
points to the old one.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import cache
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatdesk.llm.tables import read
from chatdesk.llm.words import blocks
from chatdesk.sources.storage import fresh_folder

HEAD, TAIL = 12, 4
# CRC-32C, bits reversed, and the offset of masked checksums.
POLYNOMIAL, MASK = 0x82F63B78, 0xA282EAD8
BLOCK = 512
READ_BYTES = 8_000_000
# Bytes that may begin a blank outside ASCII in UTF-8 text.
WIDE_BLANKS = (0xC2, 0xE1, 0xE2, 0xE3)
MOST_KNOWN = 1 << 22


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What two bytes do to a checksum, and what `BLOCK` zero bytes do to each byte of it."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> 1) ^ np.where(one & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    pair = np.arange(1 << 16, dtype=np.uint32)
    first = one[pair & 255]
    two = one[(first ^ pair >> 8) & 255] ^ first >> 8
    state = (np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)).ravel()
    for _ in range(BLOCK // 2):
        state = two[state & 0xFFFF] ^ state >> 16
    return two, state.reshape(4, 256)


def masked_checksums(parts: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of every part.

    Parts are cut into blocks that are worked on side by side and then chained.
    They end with a block, since zero bytes before a part change nothing as long
    as the start value, all ones, is added by flipping its first four bytes.
    """
    two, skip = _tables()
    sizes = np.array([len(p) for p in parts], np.int64)
    count = -(-sizes // BLOCK)
    ends = np.cumsum(count)
    data = np.zeros(count.sum() * BLOCK, np.uint8)
    for part, size, end in zip(parts, sizes, ends * BLOCK):
        data[end - size : end] = np.frombuffer(part, np.uint8)
    for i in range(4):
        data[(ends * BLOCK - sizes)[sizes > i] + i] ^= 255
    block = np.zeros(len(data) // BLOCK, np.uint32)
    for word in np.ascontiguousarray(data.view("<u2").reshape(-1, BLOCK // 2).T):
        block = two[(block ^ word) & 0xFFFF] ^ block >> 16
    state, done = np.zeros(len(parts), np.uint32), 0
    while len(left := np.flatnonzero(count > done)):
        old = state[left]
        moved = skip[0][old & 255] ^ skip[1][old >> 8 & 255] ^ skip[2][old >> 16 & 255] ^ skip[3][old >> 24]
        state[left] = moved ^ block[(ends - count)[left] + done]
        done += 1
    # What is left of the start value after a part of fewer than four bytes.
    unused = np.array([0xFFFFFFFF, 0xFFFFFF, 0xFFFF, 0xFF, 0], np.uint32)[np.minimum(sizes, 4)]
    state ^= unused ^ np.uint32(0xFFFFFFFF)
    return (state >> 15 | state << 17) + np.uint32(MASK)


def _stretches(raw: np.ndarray) -> np.ndarray:
    """Places that no token of a byte-level vocabulary reaches across.

    These are single blanks between printed characters and marks that follow an
    ASCII letter.  Places next to what may be a blank outside ASCII are left out.
    """
    blank, wide, mark, letter = np.zeros((4, 256), bool)
    blank[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
    wide[list(WIDE_BLANKS)] = True
    mark[list(b".,;:!?")] = True
    letter[65:91] = letter[97:123] = True
    at = np.flatnonzero(raw[:-1] == 32)
    before, after = raw[at - 1], raw[at + 1]
    single = at[~(blank[before] | blank[after] | wide[after] | wide[raw[at - 2]] | wide[raw[at - 3]])]
    return np.concatenate([single, np.flatnonzero(mark[raw[1:]] & letter[raw[:-1]]) + 1])


class Tokens:
    """Ids of many texts, from a tokenizer of the tokenizers library.

    With a byte-level vocabulary, the stretches between single blanks are encoded
    once and remembered until there are `MOST_KNOWN` ids of them, as most are
    words that come again.  Other tokenizers get whole texts.  Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, spec: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        steps = json.loads(spec)
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        self.line_end = self._encode(["\n"])[0]
        self.by_word = (
            not steps["normalizer"] and plain.items() <= (steps["pre_tokenizer"] or {}).items() and len(self.line_end) == 1
        )
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new stretches; plain words are encoded together, one a line."""
        bare = [w[1:] if w[:1] == " " else w for w in words]
        plain = [w for w, b in zip(words, bare) if b and "\n" not in b and b == b.strip()]
        other = [w for w, b in zip(words, bare) if not b or "\n" in b or b != b.strip()]
        lines = np.array(self._encode(["\n".join([*plain, ""])])[0], np.uint32)
        stops = np.flatnonzero(lines == self.line_end[0])
        found = self._encode(other)
        sizes = [*np.diff(stops, prepend=-1) - 1, *map(len, found)]
        self.known.update(zip(plain + other, range(len(self.known), len(self.known) + len(sizes))))
        self.ids = np.concatenate([self.ids, np.delete(lines, stops), *(np.array(f, np.uint32) for f in found)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int64)])

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(ids, np.uint32) for ids in self._encode(texts)]
        if len(self.ids) > MOST_KNOWN:
            self._forget()
        encoded = [t.encode() for t in texts]
        raw = b"".join(encoded)
        limits = np.cumsum([0, *map(len, encoded)])
        cut = np.zeros(len(raw) + 1, bool)
        cut[_stretches(np.frombuffer(raw, np.uint8))] = True
        cut[limits] = True
        cuts = np.flatnonzero(cut)
        stretches = pa.Array.from_buffers(
            pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(raw)]
        ).dictionary_encode()
        words = stretches.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [w for w in words if w not in self.known]:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[stretches.indices.to_numpy()]
        sizes = self.ends[at + 1] - self.ends[at]
        stop = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(stop[-1]) + np.repeat(self.ends[at] - stop[:-1], sizes)]
        return np.split(ids, stop[np.searchsorted(cuts, limits[1:-1])])


@cache
def tokens_of(spec: str) -> Tokens:
    """The tokenizer of this worker, which keeps what it knows from task to task."""
    return Tokens(spec)


def _place(folder: str) -> tuple[FileSystem, str]:
    """The file system of a folder and its path there."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = None) -> None:
    """Write the ids of all documents, in ascending order of doc_id, to record files and an index.

    `folder` is new and reachable by every executor; files go to its `data`, the
    index to `index`.  `end_id` is appended to each document.  Ids take two bytes
    each if the vocabulary allows it, else four.  A null text counts as empty.
    Rows that share an id are kept, ordered by text; those without one come first.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    end = [] if end_id is None else [end_id]
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "part", "file", "place", "first", "n_tokens", "width"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, tokens, out = TaskContext.get().partitionId(), None, None
        name = f"{part:06d}-{uuid.uuid4().hex}.tfrecord"
        first = 0
        for batch in batches:
            if out is None:
                tokens = tokens_of(spec)
                width = 2 if max(tokens.tokenizer.get_vocab_size() - 1, *end, 0) < 1 << 16 else 4
                store, path = _place(f"{folder}/data")
                store.create_dir(path)
                out = store.open_output_stream(f"{path}/{name}")
            for row, texts in blocks(batch["text"].to_pylist()):
                records = [np.append(ids, end).astype(f"<u{width}").tobytes() for ids in tokens(texts)]
                lengths = [pack("<Q", len(r)) for r in records]
                sizes = np.array([len(r) for r in records])
                place = out.tell() + np.cumsum(sizes + HEAD + TAIL) - sizes - HEAD - TAIL
                checks = masked_checksums(lengths + records).astype("<u4")
                for length, record, own, whole in zip(lengths, records, checks, checks[len(records) :]):
                    out.write(b"".join((length, own.tobytes(), record, whole.tobytes())))
                counts, n = sizes // width, len(texts)
                yield pa.record_batch([
                    batch["doc_id"].slice(row, n), np.full(n, part, np.int32), pa.array([name] * n), place,
                    first + np.cumsum(counts) - counts, counts, np.full(n, width, np.int32),
                ], names)
                first += int(counts.sum())
        if out is not None:
            out.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = f"doc_id {kind}, part int, file string, place long, first long, n_tokens long, width int"
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: doc_id, start (ids in all records before it), n_tokens, and where it lies."""
    index = spark.read.parquet(f"{folder}/index")
    # One row per file.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return index.join(starts, "part").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens",
        F.concat(F.lit(f"{folder}/data/"), "file").alias("file"), "place", "width",
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records of index rows, in the order and partitions of those rows.

    Returns doc_id, start, n_tokens and `ids`, four bytes each with the lowest
    first (numpy's `<u4`).  Neighbours in a file are read together.  A record
    that does not match its checksums is an error.
    """
    names = ["doc_id", "start", "n_tokens", "ids"]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            files = batch["file"].to_pylist()
            place, count, width = (batch[c].to_numpy() for c in ("place", "n_tokens", "width"))
            size = count * width
            stop = place + size + HEAD + TAIL
            turn = np.cumsum(size) // READ_BYTES
            new = np.flatnonzero((place[1:] != stop[:-1]) | (turn[1:] != turn[:-1])) + 1
            new = sorted({0, *new.tolist(), *(i for i in range(1, len(files)) if files[i] != files[i - 1])})
            for a, b in zip(new, [*new[1:], len(files)]):
                if a == b:
                    continue
                if files[a] != name:
                    name = files[a]
                    store, path = _place(name)
                    file = store.open_input_file(path)
                data = file.read_at(int(stop[b - 1] - place[a]), int(place[a]))
                at = place[a:b] - place[a]
                heads = [data[i : i + 8] for i in at]
                records = [data[i + HEAD : i + HEAD + n] for i, n in zip(at, size[a:b])]
                found = b"".join(data[i + 8 : i + HEAD] for i in at) + b"".join(
                    data[i + HEAD + n : i + HEAD + n + TAIL] for i, n in zip(at, size[a:b])
                )
                if found != masked_checksums(heads + records).astype("<u4").tobytes():
                    raise ValueError(f"damaged record in {name}, between bytes {place[a]} and {stop[b - 1]}")
                ids = [np.frombuffer(r, f"<u{w}").astype("<u4").tobytes() for r, w in zip(records, width[a:b])]
                yield pa.record_batch([*(batch[c].slice(a, b - a) for c in names[:3]), pa.array(ids, pa.binary())], names)

    kind = index.schema["doc_id"].dataType.simpleString()
    return index.mapInArrow(fetch, f"doc_id {kind}, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize all documents into record files and sum up what a reader finds there.

    `tokenizer_file` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    folder = fresh_folder(spark, "token-records")
    write_records(read(spark, data_dir, "documents"), folder, tokenizer_file, end_id=2)
    return read_records(read_index(spark, folder)).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
