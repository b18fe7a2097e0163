"""SentencePiece encoding that keeps track of where every piece came from.

The text is normalised here: at every place the longest prefix that the model's
compiled character map knows is replaced, and each byte of the result remembers
the source byte it stands for.  The model's own segmentation then runs on the
normalised text, and the lengths of its pieces lead back to spans of the source.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatdesk.llm.tables import read
from chatdesk.llm.words import blocks

SPACE = "▁".encode()
# Field numbers and piece types of the published model format.
PIECES, NORMALIZER = 1, 3
CHARACTER_MAP, DUMMY_PREFIX, EXTRA_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6


class Rules(NamedTuple):
    """How a model normalises text: trie and replacements, and what it does with spaces."""

    trie: np.ndarray
    replacements: bytes
    dummy_prefix: bool = True
    remove_extra_spaces: bool = True
    escape_spaces: bool = True
    symbols: tuple[bytes, ...] = ()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = number() if key & 7 == 2 else {1: 8, 5: 4}[key & 7]
            yield key >> 3, message[at : at + size]
            at += size


def rules_of(model: bytes) -> Rules:
    spec, symbols = {}, []
    for field, value in _fields(model):
        if field == NORMALIZER:
            spec |= dict(_fields(value))
        elif field == PIECES and (piece := dict(_fields(value))).get(3) == USER_DEFINED:
            symbols.append(piece[1])
    compiled = spec.get(CHARACTER_MAP, b"")
    size = int.from_bytes(compiled[:4], "little")
    return Rules(
        np.frombuffer(compiled[4 : 4 + size], "<u4"), compiled[4 + size :],
        bool(spec.get(DUMMY_PREFIX, 1)), bool(spec.get(EXTRA_SPACES, 1)), bool(spec.get(ESCAPE_SPACES, 1)),
        tuple(sorted(symbols, key=len, reverse=True)),
    )


class Normalizer:
    """Applies a model's rules to UTF-8 text."""

    def __init__(self, rules: Rules) -> None:
        self.rules = rules
        self.units = rules.trie.tolist()
        starts = {s[:1] for s in rules.symbols} | {bytes([b]) for b in range(256) if self._child(0, b) is not None}
        self.special = re.compile(b"[" + b"".join(re.escape(s) for s in sorted(starts)) + b"]") if starts else None

    def _child(self, node: int, byte: int) -> int | None:
        """The unit that `byte` leads to; a unit packs a label, a leaf flag and an offset."""
        if not self.units:
            return None
        unit = self.units[node]
        child = node ^ (unit >> 10 << ((unit & 512) >> 6)) ^ byte
        return child if child < len(self.units) and self.units[child] & 0x800000FF == byte else None

    def _longest(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest known prefix of the text from `at` on, and what replaces it."""
        for symbol in self.rules.symbols:
            if text.startswith(symbol, at):
                return len(symbol), symbol
        node, found, length = 0, -1, 0
        for i in range(at, len(text)):
            node = self._child(node, text[i])
            if node is None:
                break
            unit = self.units[node]
            if unit >> 8 & 1:
                found, length = self.units[node ^ (unit >> 10 << ((unit & 512) >> 6))] & 0x7FFFFFFF, i + 1 - at
        if found < 0:
            first = text[at]
            length = 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
            return length, text[at : at + length]
        return length, self.rules.replacements[found : self.rules.replacements.index(0, found)]

    def _mapped(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Bytes after the character map, and the source byte of each."""
        if self.special is None:
            return np.frombuffer(text, np.uint8), np.arange(len(text))
        out, source, at = [], [], 0
        while at < len(text):
            match = self.special.search(text, at)
            plain = match.start() if match else len(text)
            out.append(text[at:plain])
            source.append(np.arange(at, plain))
            if match:
                length, new = self._longest(text, plain)
                same = new == text[plain : plain + length]
                out.append(new)
                source.append(np.arange(plain, plain + length) if same else np.full(len(new), plain))
                plain += length
            at = plain
        return np.frombuffer(b"".join(out), np.uint8), np.concatenate(source) if source else np.zeros(0, np.int64)

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the source byte of each of its bytes, then the source's length."""
        raw = text.encode("utf-8", "surrogatepass")
        data, source = self._mapped(raw)
        source = np.append(source, len(raw))
        if self.rules.remove_extra_spaces and len(data):
            blank = data == 32
            keep = ~blank | np.concatenate([[False], ~blank[:-1]])
            data, source = data[keep], source[np.append(keep, True)]
        if not len(data):
            return "", source[-1:]
        if self.rules.dummy_prefix:
            data, source = np.concatenate([[np.uint8(32)], data]), np.concatenate([source[:1], source])
        space, data = b" ", data.tobytes()
        if self.rules.escape_spaces:
            repeats = np.where(np.frombuffer(data, np.uint8) == 32, len(SPACE), 1)
            space, data, source = SPACE, data.replace(b" ", SPACE), np.repeat(source, np.append(repeats, 1))
        if self.rules.remove_extra_spaces:
            while data.endswith(space):
                data = data[: -len(space)]
        return data.decode("utf-8", "surrogatepass"), source[: len(data) + 1]


class Encoder:
    """Encodes with a model's pieces after our own normalisation; decodes as the model does."""

    def __init__(self, model: bytes) -> None:
        self.normalize = Normalizer(rules_of(model))
        as_is = bytes([CHARACTER_MAP << 3 | 2, 0, DUMMY_PREFIX << 3, 0, EXTRA_SPACES << 3, 0, ESCAPE_SPACES << 3, 0])
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        # A later value of a field replaces an earlier one, so this copy leaves its input as it is.
        self.segment = sentencepiece.SentencePieceProcessor(model_proto=model + bytes([NORMALIZER << 3 | 2, len(as_is)]) + as_is)
        pieces = [dict(_fields(value)) for field, value in _fields(model) if field == PIECES]
        kinds = np.array([p.get(3, 1) for p in pieces])
        self.sizes = np.where(kinds == BYTE, 1, np.where(kinds == CONTROL, 0, [len(p[1]) for p in pieces]))
        self.unknown = int(np.flatnonzero(kinds == UNKNOWN)[0])

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids with the end id, and the first and last + 1 source byte of each piece."""
        normal = [self.normalize(t) for t in texts]
        found = []
        for (text, source), ids in zip(normal, self.segment.encode([t for t, _ in normal], add_eos=True, num_threads=1)):
            ids = np.array(ids, np.int32)
            sizes = self.sizes[ids]
            if (ids == self.unknown).any():
                sizes = np.array([len(p.encode()) for p in self.segment.encode(text, out_type=str)] + [0])
            ends = np.cumsum(sizes)
            found.append((ids, source[ends - sizes], source[ends]))
        return found


@cache
def encoder(model: bytes) -> Encoder:
    return Encoder(model)


def encode_documents(docs: DataFrame, model_file: str, spans: bool = True) -> DataFrame:
    """One row per row of `docs`: doc_id, ids, decoded text and, with `spans`, starts and ends.

    `starts` and `ends` are byte offsets in the UTF-8 source.  A null text
    counts as empty and has only the end id.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            for first, texts in blocks(batch["text"].to_pylist()):
                found = own.encode(texts)
                lists = [pa.array((x[k] for x in found), pa.list_(pa.int32())) for k in range(3 if spans else 1)]
                decoded = pa.array(own.whole.decode([x[0].tolist() for x in found]), pa.string())
                yield pa.record_batch([batch["doc_id"].slice(first, len(texts)), decoded, *lists], ["doc_id", "decoded", "ids", "starts", "ends"][: 2 + len(lists)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, decoded string, ids array<int>" + ", starts array<int>, ends array<int>" * spans
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded text, to compare tokenizer versions over a corpus.

    `model_file` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read(spark, data_dir, "documents"), model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
