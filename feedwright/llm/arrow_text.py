"""Vectorised reading of Arrow text columns inside tasks: words and word shingles as 64-bit hashes.

A word is a run of characters other than ASCII white space (space, tab, line feed, vertical tab,
form feed, carriage return), compared with A-Z lower-cased. Texts are read in windows of a few
megabytes, so the memory needed doesn't grow with a batch or with one very long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# One random 64-bit value for each byte; A-Z share those of a-z.
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting integers takes less time than the hash table of ``np.unique``."""
    values = np.sort(values)
    first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_tables: dict[int, np.ndarray] = {}


def _power_table(base: int, count: int) -> np.ndarray:
    if base not in _tables or len(_tables[base]) < count:
        _tables[base] = _powers(base, max(count, WINDOW_BYTES + 1))
    return _tables[base]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one array and each text's start in it (and the end); null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def _window_words(raw: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words in ``raw``; ``first`` marks the bytes that begin a text."""
    inside = ~_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * _power_table(_BASE, len(raw))[: len(raw)], out=sums[1:])
    return starts, mix((sums[stops] - sums[starts]) * _power_table(_BASE_INVERSE, len(raw) + 1)[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where each text's words start (and end) among them."""
    raw, offsets = text_bytes(texts)
    first = np.zeros(len(raw) + 1, dtype=bool)
    first[offsets] = True
    found, places, at = [], [], 0
    while at < len(raw):
        stop = min(len(raw), at + WINDOW_BYTES)
        while stop < len(raw):  # a window ends at white space or at a text's end
            cuts = np.flatnonzero(_SPACE[raw[at:stop]] | first[at + 1 : stop + 1])
            if len(cuts):
                stop = at + int(cuts[-1]) + 1
                break
            stop = min(len(raw), stop + WINDOW_BYTES)
        starts, hashes = _window_words(raw[at:stop], first[at:stop])
        places.append(starts + at)
        found.append(hashes)
        at = stop
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(places), offsets)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its word shingles; a shorter text is one shingle."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):  # few texts at a time, as hashes take more room than text
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + WINDOW_BYTES, side="right")) - 1)
        yield from _shingle_sets(texts.slice(start, stop - start), width)
        start = stop


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words, bounds = word_hashes(texts)
    rolled = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for step in range(width):
        rolled = rolled * _SHINGLE_BASE + words[step : step + len(rolled)]
    rolled = mix(rolled)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if stop - start >= width:
            yield sorted_distinct(rolled[start : stop - width + 1])
        elif stop > start:
            whole = np.array([stop - start], dtype=np.uint64)
            for word in range(start, stop):
                whole = mix(whole * _SHINGLE_BASE + words[word : word + 1])
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)
