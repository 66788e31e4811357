"""Words of whole Arrow batches as numpy arrays of positions and 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, unless other separators are given. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
BLOCK_BYTES = 1 << 17

#: All ASCII bytes but letters and digits.
MARKS = bytes(b for b in range(128) if not chr(b).isalnum())
BYTE_CODES = np.random.default_rng(20250901).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


@lru_cache
def _tables(separators: bytes, marks: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every byte: whether it is a separator, the kind of word that it belongs to, and its code in hashes."""
    separates = np.zeros(256, bool)
    separates[list(separators)] = True
    kinds = (~separates).astype(np.uint8)
    if marks:
        kinds[[b for b in MARKS if not separates[b]]] = 2
    return separates, kinds, np.where(separates, np.uint64(0), BYTE_CODES)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS = powers(0x9E3779B97F4A7C15, 4096)


def slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in parts of about ``most_bytes`` of text; a longer text has its own part."""
    if not batch.num_rows:
        return
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + most_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, a line feed after each, and the n + 1 offsets of the texts."""
    text = lambda x: pa.scalar(x, pa.large_binary())
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_binary()), text(b"")), text(b""), text(b"\n"))
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset:ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2], np.uint8) if ended.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of n texts: bytes ``data[start:end]`` of each, its hash, and where each text's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes_of: np.ndarray) -> np.ndarray:
    """Polynomial hashes of ``data[start:end]``, from one pass over the bytes of the words."""
    global _POWERS
    length = end - start
    longest = int(length.max())
    if longest > len(_POWERS):
        _POWERS = powers(0x9E3779B97F4A7C15, 2 * longest)
    lo = int(start[0])
    span = int(end[-1]) - lo
    place = np.arange(span)
    place -= np.repeat(start - lo, np.diff(start, append=end[-1]))
    codes = codes_of[data[lo:lo + span]]
    codes *= _POWERS.take(place, mode="clip")
    return mixed(np.add.reduceat(codes, start - lo) + length.astype(np.uint64))


def words(texts: pa.Array, lower: bool = False, marks: bool = False, separators: bytes = SPACES) -> Words:
    """Split texts into words; ``lower`` turns A-Z into a-z first and nothing else.

    With ``marks``, runs of letters and digits and runs of other characters are words of their own.
    The line feed must be one of the ``separators``, as it stands between texts.
    """
    separates, kinds, codes = _tables(separators, marks)
    data, offsets = joined_bytes(texts)
    if lower:
        data = _lower[data]
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        stop = min(len(data), at + BLOCK_BYTES)
        while stop < len(data) and not separates[data[stop - 1]]:
            gap = np.flatnonzero(separates[data[stop:stop + BLOCK_BYTES]])
            stop = stop + int(gap[0]) + 1 if len(gap) else min(len(data), stop + BLOCK_BYTES)
        kind = np.zeros(stop - at + 2, np.uint8)
        kind[1:-1] = kinds[data[at:stop]]
        edge = kind[1:] != kind[:-1]
        start, end = np.flatnonzero(edge & (kind[1:] > 0)) + at, np.flatnonzero(edge & (kind[:-1] > 0)) + at
        if len(start):
            starts.append(start)
            ends.append(end)
            hashes.append(_word_hashes(data, start, end, codes))
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    start = join(starts, np.int64)
    return Words(data, start, join(ends, np.int64), join(hashes, np.uint64), np.searchsorted(start, offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, in order, and where each text's runs begin.

    A text with fewer words has one run of all of them; a text without words has none.
    """
    count = found.count
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], runs) + np.repeat(found.first[:-1], runs)
    last = np.repeat(found.first[1:], runs)
    out = np.zeros(len(place), np.uint64)
    short = np.repeat(count < size, runs)
    for k in range(size):
        at = place + k
        part = found.hash[np.minimum(at, max(len(found.hash) - 1, 0))]
        if short.any():
            part = np.where(at < last, part, np.uint64(0))
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += part
    return mixed(out), first
