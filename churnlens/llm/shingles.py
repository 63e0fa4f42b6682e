"""Sets of hashed word shingles and their MinHash bands, computed for many texts at once with NumPy."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

#: Texts are hashed in slices of about this many bytes; the temporary arrays take some fifty times as much.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _make_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, dtype=np.uint64)]) for b in (_BASE, inverse))


@cache
def _kept_powers() -> tuple[np.ndarray, np.ndarray]:
    return _make_powers(2 * SLICE_BYTES)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least `size` of each. Only those for usual texts are kept."""
    return _kept_powers() if size <= 2 * SLICE_BYTES else _make_powers(size)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of MurmurHash3)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _slices(texts: Sequence[str | None]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def shingle_sets(texts: Sequence[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its runs of `words` words.

    Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage
    return; A-Z count as a-z. A text with fewer words gives one hash of the whole sequence, a
    null text or one without words an empty array.
    """
    weights = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for encoded in _slices(texts):
        data = _LOWER[np.frombuffer(b" ".join(encoded) + b" ", dtype=np.uint8)]
        space = _IS_SPACE[data]
        edges = np.flatnonzero(np.diff(np.r_[True, space]))
        starts, ends = edges[::2], edges[1::2]
        forward, back = _powers(len(data))
        sums = np.r_[np.uint64(0), np.cumsum(_BYTE_VALUES[data] * forward[: len(data)])]
        hashed = mix((sums[ends] - sums[starts]) * back[starts])
        runs = np.zeros(len(hashed), dtype=np.uint64)
        for i, weight in enumerate(weights):
            runs[: len(hashed) - i] += hashed[i:] * weight
        runs = mix(runs)
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(x) + 1 for x in encoded]))
        for first, last in zip(bounds, bounds[1:]):
            if last - first >= words:
                yield np.unique(runs[first : last - words + 1])
            elif last > first:
                few = hashed[first:last] * weights[: last - first]
                yield mix(few.sum(dtype=np.uint64, keepdims=True) + np.uint64(last - first))
            else:
                yield np.empty(0, dtype=np.uint64)


def digest(hashes: np.ndarray) -> str:
    """A 128-bit name of a set: equal sets, and only they, have the same one."""
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).hexdigest()


class MinHashBands:
    """Names of the buckets in which similar sets meet.

    Two sets whose Jaccard similarity is `similarity` share no bucket with a probability below
    `miss`; more similar ones meet more surely still.
    """

    def __init__(self, similarity: float, rows: int, miss: float = 1e-6) -> None:
        self.rows = rows
        self.bands = int(np.ceil(np.log(miss) / np.log1p(-(similarity**rows))))
        random = np.random.default_rng(11)
        self._factors = random.integers(0, 2**32, rows * self.bands, dtype=np.uint32) | np.uint32(1)
        self._shifts = random.integers(0, 2**32, rows * self.bands, dtype=np.uint32)
        self._weights = random.integers(0, 2**63, rows, dtype=np.uint64) | np.uint64(1)
        self._names = np.arange(self.bands, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """One signed 64-bit name a band; none for an empty set."""
        if not len(hashes):
            return np.empty(0, dtype=np.int64)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self._factors), 2**32 - 1, dtype=np.uint32)
        for at in range(0, len(short), 1024):
            values = short[at : at + 1024, None] ^ self._shifts
            values *= self._factors
            np.minimum(least, values.min(axis=0), out=least)
        rows = least.reshape(self.bands, self.rows).astype(np.uint64)
        return mix((rows * self._weights).sum(axis=1, dtype=np.uint64) + self._names).view(np.int64)
