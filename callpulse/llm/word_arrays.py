"""Words of many texts as numpy arrays: where they lie and 64-bit hashes of them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

#: Bytes that part words: the space and U+0009 to U+000D.
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 5
LETTERS = np.random.default_rng(20).integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Words in order: ``text`` is the number of the text a word lies in, ``hash`` its hash."""
    first: int
    texts: int
    text: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def bounds(self) -> np.ndarray:
        """Where each text's words begin, and the end of the last."""
        return np.searchsorted(self.text, np.arange(self.texts + 1))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers; no two give the same."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


@lru_cache(2)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def split_words(texts: list[str | None], chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """Split texts into words, some texts at a time so that memory follows the longest of them.

    Null texts have no words. A word's hash is a polynomial of its UTF-8 bytes, taken from running
    sums over the chunk.
    """
    first, held, size = 0, [], 0
    for k, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size >= chunk_bytes or k == len(texts) - 1:
            yield _words(first, held)
            first, held, size = k + 1, [], 0


def _words(first: int, texts: list[bytes]) -> Words:
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    room = 1 << int(len(data)).bit_length()
    space = SPACES[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * _powers(BASE, room)[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers(pow(BASE, -1, 1 << 64), room)[start])
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    return Words(first, len(texts), np.searchsorted(begins, start, "right") - 1, hashes, data, start, end)
