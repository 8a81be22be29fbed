"""Words of many texts as 64-bit hashes, computed column-wise in numpy.

A word is a longest run of bytes other than space and the control characters
0x09 to 0x0D. Texts are joined into one byte array, so the cost per byte is a
few array operations whatever the number or length of texts. A word's hash is
a sum of random 64-bit values, one per byte value, each times a power of an odd
base for its place in the word, then mixed; equal words hash alike everywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[np.uint64, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; the longest list asked for so far is kept."""
    if len(_POWERS.get(base, ())) < n:
        out = np.full(max(n, 1 << 20), base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.multiply.accumulate(out)
    return _POWERS[base][:n]


class Words:
    """The words of a batch of texts: hashes, byte spans, and each text's range of words."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]] if len(texts) else np.zeros(0, np.uint8)
        ends = ends - ends[0]
        # One separator after each text keeps words from running into the next text.
        self.data = np.insert(data, ends[1:], 0x20)
        solid = np.zeros(len(self.data) + 1, bool)
        np.logical_not(_SPACE[self.data], out=solid[1:])
        edge = np.flatnonzero(solid[1:] != solid[:-1])
        self.start, self.end = edge[::2], edge[1::2]
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_VALUES[fold_case][self.data] * powers(_BASE, len(self.data)), out=total[1:])
        shift = powers(_BASE_INVERSE, len(self.data) + 1)
        self.hash = mix((total[self.end] - total[self.start]) * shift[self.start])
        self.text_start = ends[:-1] + np.arange(len(texts))
        self.first = np.searchsorted(self.start, np.append(self.text_start, len(self.data)))

    def counts(self) -> np.ndarray:
        """Number of words per text."""
        return np.diff(self.first)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text, or a single longer text."""
    for batch in batches:
        lengths = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), np.int64)
        block = np.cumsum(lengths) // max_bytes
        cuts = np.flatnonzero(np.diff(block)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
            if hi > lo:
                yield batch.slice(lo, hi - lo)
