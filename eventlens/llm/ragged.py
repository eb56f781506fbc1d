"""Ragged arrays backed by one flat NumPy array, for processing a block of texts without looping over words."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# 2^64 divided by the golden ratio: the standard odd multiplier for bit mixing (Fibonacci hashing).
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Ragged:
    """Array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def grouped(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> "Ragged":
        """Group values by row index into ``num_rows`` rows, preserving their order within each row."""
        return cls(
            values[np.argsort(row_indices, kind="stable")],
            lengths_to_offsets(np.bincount(row_indices, minlength=num_rows)),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self):
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def looked_up(self, table: np.ndarray) -> "Ragged":
        """Map each value to ``table[value]``."""
        return Ragged(table[self.values], self.offsets)

    def joined(self, offsets: np.ndarray) -> "Ragged":
        """Concatenate rows ``offsets[i]:offsets[i + 1]`` into output row ``i``."""
        return Ragged(self.values, self.offsets[offsets])

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def sums(self) -> np.ndarray:
        is_nonempty = self.lengths > 0
        sums = np.zeros(len(self), self.values.dtype)
        sums[is_nonempty] = np.add.reduceat(self.values, self.offsets[:-1][is_nonempty])
        return sums

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_new = np.ones(len(self.values), bool)
        is_new[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_new[self.offsets[:-1][self.lengths > 0]] = True
        return Ragged(
            sorted_rows.values[is_new], lengths_to_offsets(is_new)[self.offsets]
        )

    def ngrams(self, n: int) -> "Ragged":
        """Return a 64-bit hash of every n-gram in each row. Values must be non-zero, since zero is used for padding.

        A row shorter than ``n`` produces one hash, and an empty row produces none.
        """
        padded = np.insert(
            self.values.astype(np.uint64, copy=False),
            np.repeat(self.offsets[1:], n - 1),
            0,
        )
        hashes = np.zeros(max(len(padded) - n + 1, 0), np.uint64)
        for i in range(n):
            hashes += padded[i : i + len(hashes)]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
        counts = np.maximum(self.lengths - n + 1, self.lengths > 0)
        starts = self.offsets[:-1] + np.arange(len(self)) * (n - 1)
        return Ragged(hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts))
