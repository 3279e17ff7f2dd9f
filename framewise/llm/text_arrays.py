"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts come as Arrow string arrays. They are taken in blocks of bounded size, so the memory
of a task does not grow with its partition; a single text longer than a block is a block
of its own. A word is a run of bytes other than space and the controls 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
_STEP = np.uint64(0x9E3779B97F4A7C13)  # odd, 3 modulo 8, so 1 - step has a single factor of two
_BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_UNSTEP = np.uint64(pow(int(_STEP), -1, 2**64))


class _Tables(dict):
    """Tables that each process fills for itself: they are not sent along with code."""

    def __reduce__(self):
        return _Tables, ()


_powers = _Tables()


@dataclass
class Block:
    """Texts ``first`` to ``first + len(offsets) - 1`` of an array, as one run of bytes."""

    first: int
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than texts

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Block:
        """The same texts with A to Z in lower case."""
        return Block(self.first, _LOWER[self.data], self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the number of words of each text."""
        inside = ~_SPACE[self.data]
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(self.size, np.int64)
        cut = np.zeros(len(inside) + 1, bool)
        cut[self.offsets] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | cut[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | cut[1:-1]
        starts = np.flatnonzero(begins)
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return starts, np.flatnonzero(ends) + 1, counts

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from each start to its end."""
        sums = self.prefix()
        return self.ranges(sums, starts, ends)

    def prefix(self) -> np.ndarray:
        """Running sums from which ``ranges`` hashes any run of bytes."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _powers_of(_STEP, len(self.data))[: len(self.data)], out=sums[1:])
        return sums

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of runs of bytes; equal runs have equal hashes wherever they stand, in any block."""
        return mixed((sums[ends] - sums[starts]) * _powers_of(_UNSTEP, len(self.data))[starts])


def _powers_of(step: np.uint64, size: int) -> np.ndarray:
    known = _powers.get(int(step))
    if known is None or len(known) < size:
        known = np.full(max(size, BLOCK_BYTES), step)
        known[0] = 1
        known = _powers[int(step)] = np.cumprod(known, dtype=np.uint64)
    return known


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finaliser of the public splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts in order, in blocks of at most ``most`` bytes or one text; null is empty."""
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    wide = texts.cast(pa.large_string())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1 + wide.offset)[wide.offset:] if len(wide) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(wide):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        last = min(last, len(wide))
        yield Block(first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last
