"""Word-level suffix array for a single shard, with vectorized binary search over many patterns."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import run_start_mask
from holdfast.llm.words import Words

# Two ranks and a position of this bit width fit in one int64, and sorting packed values is much faster than argsort.
PACKED_BITS = 21


def _sort_by_key(
    keys: np.ndarray, suffixes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    if bits <= PACKED_BITS:
        packed = np.sort(keys << bits | suffixes)
        return packed >> bits, packed & (2**bits - 1)
    order = np.argsort(keys)
    return keys[order], suffixes[order]


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    Every symbol must be less than ``len(symbols)``, and the last symbol must be unique.
    """
    bits = len(symbols).bit_length()
    ranks = symbols.astype(np.int64)
    step = 1
    order = np.empty_like(ranks)
    slots = np.arange(len(ranks))
    suffixes = np.arange(len(ranks))
    while len(slots):
        keys, suffixes = _sort_by_key(
            ranks[suffixes] << bits | ranks.take(suffixes + step, mode="clip"),
            suffixes,
            bits,
        )
        is_run_start = run_start_mask(keys)
        order[slots], ranks[suffixes] = suffixes, np.maximum.accumulate(
            slots * is_run_start
        )
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        slots = slots[tied]
        suffixes = suffixes[tied]
        step = 2 * step
    return order


class SearchStep(NamedTuple):
    """Suffix array ranges per pattern: ``[low, high)`` matches ``length`` words, ``[next_low, next_high)`` one more."""

    length: int
    patterns: np.ndarray
    low: np.ndarray
    next_low: np.ndarray
    next_high: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Generalized suffix array over several texts. Each ends in a unique sentinel, so matches never span texts."""

    def __init__(self, words: Words):
        text_indices = np.arange(len(words.offsets) - 1)
        self.symbols = np.insert(
            words.codes, words.offsets[1:], len(words.vocabulary) + text_indices
        )
        self.order = sort_suffixes(self.symbols)
        self._text_starts = words.offsets[:-1] + text_indices

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's text index and its word offset within that text."""
        text_indices = np.searchsorted(self._text_starts, positions, "right") - 1
        return text_indices, positions - self._text_starts[text_indices]

    def _lower_bound(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        low, high, active = low.copy(), high.copy(), np.arange(len(low))
        while len(active := active[low[active] < high[active]]):
            middle = (low[active] + high[active]) // 2
            is_less = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_less]], high[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
        return low

    def search(self, symbols: np.ndarray, patterns: np.ndarray) -> Iterator[SearchStep]:
        """Narrow each pattern's suffix array range one word at a time, yielding each step until all ranges are empty.

        ``patterns`` holds start positions in ``symbols``. Each pattern ends at the next -1.
        """
        length = 0
        low = np.zeros_like(patterns)
        high = np.full_like(patterns, len(self.order))
        while len(patterns):
            targets = symbols[patterns + length]
            next_low = self._lower_bound(low, high, length, targets)
            next_high = self._lower_bound(next_low, high, length, targets + 1)
            yield SearchStep(length, patterns, low, next_low, next_high, high)
            has_match = next_low < next_high
            length = length + 1
            patterns = patterns[has_match]
            low = next_low[has_match]
            high = next_high[has_match]
