"""Words and word shingles of whole Arrow text columns, hashed with numpy a block of rows at a time.

Words are runs of bytes other than the given separators, space and 0x09-0x0D
unless said otherwise. Texts are never decoded: every rule works on UTF-8 bytes.
Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are hashed in pieces of about this many bytes, so that memory does not follow their length.
PIECE_BYTES = 1 << 18
# Rows are handed on in blocks of about this many bytes of text; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 20

# Which capitals hash like small letters: A-Z, or also accented Latin ones. The latter rule makes some
# letters of other scripts hash alike too, which suits searches but not exact counts.
ASCII_CASE, LATIN_CASE = "ascii", "latin"

_BASE = 0x9E3779B97F4A7C15 | 1
SPACES = b" \t\n\x0b\x0c\r"
# Everything in ASCII that is neither a letter nor a digit.
MARKS = bytes(b for b in range(128) if not chr(b).isalnum())


@dataclass
class Words:
    """Word hashes of consecutive rows: row ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    stems: np.ndarray | None = None  # a row for each stem length asked for: hashes of the first bytes of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=8)
def _tables(fold: str, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold:
        value[ord("A"):ord("Z") + 1] = value[ord("a"):ord("z") + 1]
    if fold == LATIN_CASE:  # the second bytes of these letters: 0x80-0x9E in capitals, 0xA0-0xBE in small ones
        value[0x80:0x9F] = value[0xA0:0xBF]
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return value, inside


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def _hash_piece(data: np.ndarray, breaks: np.ndarray, fold: str,
                separators: bytes, stems: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, stem hashes and start positions of the words in ``data``; a word also ends before each position in ``breaks``."""
    value, inside = _tables(fold, separators)
    keep = inside[data]
    start, end = keep.copy(), keep.copy()
    start[1:] &= ~keep[:-1]
    end[:-1] &= ~keep[1:]
    breaks = breaks[(breaks > 0) & (breaks < len(data))]
    start[breaks] = keep[breaks]
    end[breaks - 1] = keep[breaks - 1]
    first, last = np.flatnonzero(start), np.flatnonzero(end)
    size = 1 << max(len(data) - 1, PIECE_BYTES * 2 - 1).bit_length()
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(value[data] * power[:len(data)], out=total[1:])
    hashes, *short = (mix((total[end] - total[first]) * inverse[first])
                      for end in (last + 1, *(np.minimum(last + 1, first + n) for n in stems)))
    return hashes, np.array(short, np.uint64).reshape(len(stems), len(first)), first


def _row_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text bytes of a string column and its row offsets within them."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def _split(data: np.ndarray, at: np.ndarray, fold: str, separators: bytes, stems: tuple[int, ...]) -> Words:
    inside = _tables(fold, separators)[1]
    hashes, shorts, starts, begin = [np.zeros(0, np.uint64)], [np.zeros((len(stems), 0), np.uint64)], [np.zeros(0, np.int64)], 0
    while begin < len(data):
        stop = begin + PIECE_BYTES
        while stop < len(data) and inside[data[stop]]:  # do not cut a word
            gap = np.flatnonzero(~inside[data[stop:stop + PIECE_BYTES]])
            stop += int(gap[0]) if len(gap) else PIECE_BYTES
        stop = min(stop, len(data))
        breaks = at[np.searchsorted(at, begin):np.searchsorted(at, stop)] - begin
        h, short, first = _hash_piece(data[begin:stop], breaks, fold, separators, stems)
        hashes.append(h)
        shorts.append(short)
        starts.append(first + begin)
        begin = stop
    bounds = np.searchsorted(np.concatenate(starts), at).astype(np.int64)
    return Words(np.concatenate(hashes), bounds, np.concatenate(shorts, axis=1) if stems else None)


def word_blocks(column: pa.Array, fold: str = ASCII_CASE, separators: bytes = SPACES,
                stems: tuple[int, ...] = ()) -> Iterator[tuple[int, int, Words]]:
    """``(first row, end row, words)`` for consecutive blocks of rows; null texts have no words.

    For each length in ``stems``, the first that many bytes of each word are hashed too.
    """
    data, at = _row_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, side="right")) - 1)
        end = min(end, len(column))
        yield row, end, _split(data[at[row]:at[end]], at[row:end + 1] - at[row], fold, separators, stems)
        row = end


def shingles(words: Words, size: int) -> Words:
    """Hashes of every ``size`` consecutive words; a row with fewer words has its whole sequence as one."""
    counts, bounds, hashes = words.counts, words.bounds, words.hashes
    short = (counts > 0) & (counts < size)
    if short.any():  # fill short rows up with "no word"
        longer = np.where(short, size, counts)
        filled = np.concatenate([[0], np.cumsum(longer)])
        out = np.zeros(filled[-1], dtype=np.uint64)
        out[np.arange(len(hashes)) + np.repeat(filled[:-1] - bounds[:-1], counts)] = hashes
        counts, bounds, hashes = longer, filled, out
    n = np.maximum(counts - size + 1, 0)
    ends = np.concatenate([[0], np.cumsum(n)])
    if not ends[-1]:
        return Words(np.zeros(0, np.uint64), ends)
    joined = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for k in range(size):
        joined = (joined + hashes[k:len(hashes) - size + 1 + k]) * np.uint64(_BASE)
        joined ^= joined >> np.uint64(29)
    return Words(mix(joined[np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], n)]), ends)


def distinct(rows: Words) -> Words:
    """The sorted distinct hashes of every row."""
    values, bounds = rows.hashes.copy(), rows.bounds
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][rows.counts > 0]] = True
    return Words(values[new], np.concatenate([[0], np.cumsum(new)])[bounds])
