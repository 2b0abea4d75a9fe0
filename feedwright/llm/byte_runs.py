"""Runs of bytes between separators in Arrow text columns: where they are and a 64-bit hash of each.

Separators are ASCII characters, so the runs of a text's UTF-8 bytes are those of its characters. A-Z are
lower-cased first. Two runs are taken for equal if their hashes are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedwright.llm.arrow_text import mix, text_bytes

WINDOW_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] = _LOWER[ord("a") : ord("z") + 1]
_BYTE_VALUES = np.random.default_rng(20240919).integers(1, 2**63, 256, dtype=np.uint64)

_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def separators(characters: str) -> np.ndarray:
    """A table of 256 truth values: the bytes of these ASCII characters."""
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode("ascii"))] = True
    return table


def _power(base: int, count: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < count:
        steps = np.full(max(count, WINDOW_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:count]


@dataclass
class Runs:
    """All runs of a column in order; ``starts`` and ``stops`` are places in ``raw``, its lower-cased bytes."""

    raw: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray

    def bounds(self) -> np.ndarray:
        """Where each text's runs start (and end) among all runs."""
        return np.searchsorted(self.starts, self.offsets)

    def strings(self, which: np.ndarray) -> pa.Array:
        """The runs with these numbers as text."""
        lengths = (self.stops - self.starts)[which]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[which] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        buffers = [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(self.raw[places])]
        return pa.Array.from_buffers(pa.large_string(), len(which), buffers)


def byte_runs(texts: pa.Array, between: np.ndarray) -> Runs:
    """The runs of bytes outside the table ``between``; a null text has none."""
    raw, offsets = text_bytes(texts)
    raw = _LOWER[raw]
    inside = ~between[raw]
    first = np.zeros(len(raw) + 1, dtype=bool)
    first[offsets] = True
    starts = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1]]) | inside & first[:-1]) if len(raw) else np.zeros(0, np.int64)
    stops = np.flatnonzero(inside & np.concatenate([~inside[1:], [True]]) | inside & first[1:]) + 1 if len(raw) else starts
    return Runs(raw, offsets, starts, stops, _hashes(raw, starts, stops))


def _hashes(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """One hash for each run, from sums of its bytes' values over windows of whole runs."""
    out, at = np.zeros(len(starts), dtype=np.uint64), 0
    inverse = pow(_BASE, -1, 1 << 64)
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(stops, starts[at] + WINDOW_BYTES, side="right")))
        begin, end = int(starts[at]), int(stops[to - 1])
        sums = np.zeros(end - begin + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[raw[begin:end]] * _power(_BASE, end - begin), out=sums[1:])
        own = slice(at, to)
        out[own] = (sums[stops[own] - begin] - sums[starts[own] - begin]) * _power(inverse, end - begin + 1)[starts[own] - begin]
        at = to
    return mix(out)
