"""Numpy views of Arrow text columns: words and their hashes for a whole batch at once.

The functions work on UTF-8 bytes. A word is a longest run of bytes that a 256-entry table
marks; the tables here split at ASCII characters only, so no character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, to bound a task's memory.
SLICE_BYTES = 1 << 22

_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes of words between ASCII white space.
NOT_SPACE = ~_SPACES
_ASCII_LETTERS_DIGITS = np.array([i >= 0x80 or chr(i).isalnum() for i in range(256)])
#: Bytes of words made of ASCII letters and digits and of all other characters beyond ASCII.
ALPHANUMERIC = _ASCII_LETTERS_DIGITS
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], dtype=np.uint8)

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: A random 64-bit number for each byte, from which hashes are made.
BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(0, 2**64, 256, dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a short hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for slices of a string column; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size)))
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each text's place among them (one more than texts)."""
    inside = of_word[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[edges] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd step and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < length:
        steps = np.full(max(length, SLICE_BYTES + SLICE_BYTES // 4), _STEP)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = np.uint64(pow(int(_STEP), -1, 2**64))
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums over the beginnings of a sequence of hashed symbols, from which `part_hashes` takes parts."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_tables(len(values))[0][: len(values)], out=sums[1:])
    return sums


def part_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each part of the sequence; it depends on the part's symbols alone."""
    inverses = _power_tables(len(sums))[1]
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, without regard to the case of A-Z."""
    return part_hashes(running_sums(BYTE_VALUES[LOWER][data]), starts, ends)


def shingle_sets(hashes: np.ndarray, places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct `width`-word shingles of each text, sorted, and each text's place among them.

    A text with fewer words has its whole sequence as its one shingle; one without words has none.
    """
    rolled = hashes.copy()
    for j in range(1, width):
        count = max(len(hashes) - j, 0)
        rolled[:count] = mix(rolled[:count] * _STEP + hashes[j : j + count])
    counts = np.diff(places)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    values = rolled[np.arange(bounds[-1]) + np.repeat(places[:-1] - bounds[:-1], sizes)]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        whole = hashes[places[i] : places[i] + 1]
        for j in range(places[i] + 1, places[i + 1]):
            whole = mix(whole * _STEP + hashes[j : j + 1])
        values[bounds[i]] = whole[0]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][sizes > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]
