"""Vectorised word handling over UTF-8 bytes, for use inside Arrow tasks.

Texts are processed in blocks of a few megabytes, so a task needs memory for one
block (or for one text, where a single text is longer), whatever the batch holds.
Word and window hashes are polynomial hashes taken from running sums, hence a
window costs the same at any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

BLOCK_BYTES = 1 << 20
# Bytes from which a word is hashed by itself.
LONG_WORD = 256


def byte_set(*ranges: tuple[int, int], inverted: bool = False) -> np.ndarray:
    """A lookup table over byte values that is true inside the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return ~table if inverted else table


# Everything but ASCII white space makes a word.
VISIBLE = byte_set((0x20, 0x20), (0x09, 0x0D), inverted=True)
# ASCII letters and digits and every non-ASCII character make a word.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


@dataclass
class Block:
    """Some consecutive texts: their bytes, joined by spaces, and where each one's words lie."""

    first: int  # position of the first text in its batch
    data: np.ndarray  # uint8
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # one past the last byte of each word
    bounds: np.ndarray  # word positions at which texts begin, and the number of words

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def owner(self) -> np.ndarray:
        """For each word, which text of the block it belongs to."""
        return np.repeat(np.arange(self.texts), np.diff(self.bounds))


def raw_blocks(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, null as empty, about ``BLOCK_BYTES`` at a time."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.binary())
    first, held, size = 0, [], 0
    for i in range(len(column)):
        text = column[i].as_py() or b""
        if held and size + len(text) > BLOCK_BYTES:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def word_blocks(column: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Iterator[Block]:
    """Split texts into words, the longest runs of ``word_bytes``; ``lower`` maps A-Z to a-z first."""
    for first, texts in raw_blocks(column):
        joined = b" ".join(texts) + b" "
        data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        inside = word_bytes[data].view(np.int8)
        edges = np.diff(inside, prepend=np.int8(0))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        offsets = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
        yield Block(first, data, starts, ends, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
# Any odd number has an inverse modulo 2**64, so sums of shifted terms can be shifted back.
BASE = 0x5851F42D4C957F2D
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 16), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``values[start:end]`` for every pair; equal content and length give equal hashes."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(block: Block) -> np.ndarray:
    """One hash for each word of a block."""
    hashes = span_hashes(BYTE_VALUES[block.data], block.starts, block.ends)
    # Modulo 2**64, regular strings of a thousand and more characters can have equal sums.
    for i in np.flatnonzero(block.ends - block.starts >= LONG_WORD).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(block.data[block.starts[i] : block.ends[i]].tobytes())
    return hashes


def longs(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed 64-bit numbers that Spark stores."""
    return pa.array(values.view(np.int64))
