"""Words of many texts at once: where they lie and a 64-bit hash of each.

Texts are joined into one array of code points, so the cost per word is that
of a few array operations instead of Python calls.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_GAP = "\n"


class Words(NamedTuple):
    """One entry per word, in text order; `start` and `end` count code points of its text."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    prefix: np.ndarray | None


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


@cache
def letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    n = 1 << bits
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(n, _BASE, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def blocks(texts: Iterable[str | None], chars: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """Cut a list of texts into runs of about `chars` characters: first index and texts.

    A text is never cut; a null counts as empty.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1])
        if size >= chars:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def split_words(texts: list[str], letters: bool = False, prefix: int = 0) -> Words:
    """The words of each text: runs without ASCII white space or, with `letters`, runs of letters.

    With `prefix`, also a hash of each word's first so many letters.
    """
    codes = code_points(_GAP.join(texts) + _GAP)
    if letters:
        inside = letter_table()[codes]
    else:
        inside = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate([[0], edges])
    start, end = edges[::2], edges[1::2]
    up, down = _powers(max(12, int(len(codes)).bit_length()))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * up[: len(codes)], out=total[1:])
    until = lambda stop: mix((total[stop] - total[start]) * down[start])
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(
        row, start - offsets[row], end - offsets[row], until(end),
        until(np.minimum(end, start + prefix)) if prefix else None,
    )


def shingles(words: Words, width: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `width` words of one text, and the index of each run's first word.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    n = len(words.hash)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    per_row = np.bincount(words.row, minlength=rows)
    first = np.cumsum(per_row) - per_row
    place = np.arange(n) - first[words.row]
    left = per_row[words.row] - place
    at = np.flatnonzero((left >= width) | (place == 0))
    hashes = np.zeros(len(at), np.uint64)
    for i in range(width):
        inside = left[at] > i
        step = np.where(inside, words.hash[np.minimum(at + i, n - 1)], np.uint64(i + 1))
        hashes = mix(hashes * np.uint64(_BASE) + step)
    return hashes, at
