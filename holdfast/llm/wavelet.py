"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015): an integer sequence stored as searchable bit planes.

The first plane holds the most significant bit of every value. Each subsequent plane holds the next bit, after a stable
sort of the values by the previous bit. A rank query therefore maps a position in one plane to its position in the next.
"""

from dataclasses import dataclass

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in 512-bit blocks. Storing the number of set bits before each block adds 1/16 space overhead."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.packbits(bits, bitorder="little")
        blocks = np.zeros((len(bits) // _BLOCK_BITS + 1, _BLOCK_WORDS), "<u8")
        blocks.reshape(-1).view(np.uint8)[: len(packed)] = packed
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return cls(blocks, (np.cumsum(popcounts) - popcounts).astype("<u4"))

    @classmethod
    def from_bytes(cls, bits: bytes, ranks: bytes) -> "BitPlane":
        return cls(
            np.frombuffer(bits, "<u8").reshape(-1, _BLOCK_WORDS),
            np.frombuffer(ranks, "<u4"),
        )

    def to_bytes(self) -> dict[str, bytes]:
        return {"bits": self.blocks.tobytes(), "ranks": self.ones_before.tobytes()}

    def unpacked(self, length: int) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks.reshape(-1).view(np.uint8)[positions >> 3] >> (positions & 7)
            & 1
        )

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        popcounts = np.bitwise_count(
            self.blocks[block_indices] << (64 - prefix_lengths)
        ).sum(axis=1, dtype=np.int64)
        popcounts += self.ones_before[block_indices]
        return np.where(bit, popcounts, positions - popcounts)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        block_ranks = (
            self.ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self.blocks)) - self.ones_before
        )
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions


class WaveletMatrix:
    """Supports access, count and occurrence queries in one step per plane, without decoding the sequence."""

    def __init__(self, length: int, planes: list[BitPlane]):
        self.length, self.planes = length, planes
        self._zeros = [int(plane.rank(0, np.array([length]))[0]) for plane in planes]

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from unsigned integers, with one plane per bit of the largest value."""
        planes = []
        for shift in reversed(range(int(values.max(initial=1)).bit_length())):
            bits = values & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(len(values), planes)

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts from the last plane to the first."""
        values = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, (plane, zero_count) in enumerate(
            zip(self.planes[::-1], self._zeros[::-1])
        ):
            bits = plane.unpacked(self.length)
            unsorted = np.empty_like(values)
            unsorted[np.flatnonzero(~bits)] = values[:zero_count]
            unsorted[np.flatnonzero(bits)] = values[zero_count:] | (1 << shift)
            values = unsorted
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane, zero_count in zip(self.planes, self._zeros):
            bits = plane.at(positions)
            values = 2 * values + bits
            positions = bits * zero_count + plane.rank(bits, positions)
        return values

    def _path(self, value: int) -> list[tuple[BitPlane, int, int]]:
        bits = [value >> shift & 1 for shift in reversed(range(len(self.planes)))]
        return list(zip(self.planes, self._zeros, bits))

    def _sorted_range(self, value: int) -> range:
        """Return the range that ``value`` occupies after the final sort, which makes equal values contiguous."""
        bounds = np.array([0, self.length if 0 <= value < 2 ** len(self.planes) else 0])
        for plane, zero_count, bit in self._path(value):
            bounds = bit * zero_count + plane.rank(bit, bounds)
        return range(*bounds)

    def count(self, value: int) -> int:
        """Count the occurrences of ``value``."""
        return len(self._sorted_range(value))

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of ``value`` in ascending order."""
        sorted_range = self._sorted_range(value)
        positions = np.arange(sorted_range.start, sorted_range.stop)
        for plane, zero_count, bit in reversed(self._path(value)):
            positions = plane.select(bit, positions - bit * zero_count)
        return positions
