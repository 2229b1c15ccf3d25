"""FM-index (Ferragina and Manzini, 2000) over one shard's passages, with search vectorised across passages."""

import numpy as np

from glyphmill.llm.arrays import sizes_to_offsets, run_starts


class WaveletTree:
    """A sequence stored as one packed bit vector per level, with cumulative popcounts for constant-time rank queries.

    Each level's nodes are stored contiguously and split on the lowest bit first, so the leaves are in symbol order.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            ones = (symbols & (1 << bit)) != 0
            words = np.packbits(
                np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little"
            ).view("<u8")
            ones_before = sizes_to_offsets(np.bitwise_count(words))
            self._levels.append((words, ones_before, len(ones) - ones_before[-1]))
            symbols = np.concatenate([symbols.compress(~ones), symbols.compress(ones)])

    def leaf_positions(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF-mapping: the count of smaller symbols plus the symbol's occurrences before the position."""
        low_masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
        for bit, (words, ones_before, n_zeros) in enumerate(self._levels):
            word_idx = positions >> 6
            ones = ones_before.take(word_idx) + np.bitwise_count(
                words.take(word_idx) & low_masks.take(positions & 63)
            )
            zeros = positions - ones
            positions = zeros + ((symbols >> bit) & 1) * (n_zeros + ones - zeros)
        return positions


class FmIndex:
    """FM-index over passages of positive integer symbols that tracks the owner id of each occurrence.

    The occurrences of a string form a suffix array interval. Intervals are stored as two rows:
    inclusive starts and exclusive ends.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray
    ) -> None:
        text = np.insert(symbols, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._owner_minima = _build_sparse_table(
            np.repeat(owners, np.diff(offsets) + 1)[suffix_array]
        )
        self._lcp = np.append(lcp, 0)
        next_smaller = self._size - _previous_smaller(self._lcp[::-1])[::-1]
        self._enclosing = np.stack([_previous_smaller(self._lcp), next_smaller])

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return, for each start position, the length of the longest match in a passage with a lower owner id.

        Each passage is scanned right to left. Backward search extends the match by one symbol; on failure,
        the match falls back to its parent LCP interval and the symbol is retried (Ohlebusch et al., 2010).
        """
        statistics = np.zeros(len(symbols), np.int64)
        starts, cursors = offsets[:-1], offsets[1:] - 1
        lengths = np.zeros(len(owners), np.int64)
        intervals = np.tile([[0], [self._size]], len(owners))
        while (active := cursors >= starts).any():
            if not active.all():
                starts = starts[active]
                cursors = cursors[active]
                lengths = lengths[active]
                owners = owners[active]
                intervals = intervals.compress(active, axis=1)
            extended = self._transform.leaf_positions(symbols[cursors], intervals)
            matched = self._held_before(extended, owners)
            retry_indices = np.flatnonzero(~matched & (lengths > 0))
            intervals = np.where(matched, extended, intervals)
            lengths += matched
            intervals[:, retry_indices], lengths[retry_indices] = self._parents(
                intervals[:, retry_indices]
            )
            statistics[cursors] = lengths
            cursors -= 1
            cursors[retry_indices] += 1
        return statistics

    def _held_before(self, intervals: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Return whether each interval contains an occurrence with a lower owner id."""
        has_match = intervals[0] < intervals[1]
        lows, highs = intervals.compress(has_match, axis=1)
        levels = np.frexp(highs - lows)[1] - 1
        min_owners = np.minimum(
            self._owner_minima[levels, lows],
            self._owner_minima[levels, highs - (1 << levels)],
        )
        has_match[has_match] = min_owners < owners[has_match]
        return has_match

    def _parents(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each interval's parent LCP interval and the parent's common prefix length."""
        lows, highs = intervals
        boundaries = np.where(self._lcp[lows] >= self._lcp[highs], lows, highs)
        return self._enclosing[:, boundaries], self._lcp[boundaries]


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its longest common prefix (LCP) array.

    Each passage ends with a 0 sentinel that never matches any symbol, including another sentinel.
    """
    sentinel_counts = np.cumsum(text == 0)
    keys = np.where(text == 0, sentinel_counts, text + sentinel_counts[-1])
    suffix_array = np.arange(len(text))
    tied = np.arange(len(text))
    rank = np.zeros(len(text), np.int64)
    ranks_by_level = []
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = suffix_array[tied][key_order]
        is_group_start = run_starts(keys[key_order])
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        still_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * len(text) + rank[suffixes + (1 << len(ranks_by_level))]
        ranks_by_level.append(rank.astype(np.int32))
    lcp = np.zeros(len(text), np.int64)
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        lcp[1:] += (
            rank[suffix_array[1:] + lcp[1:]] == rank[suffix_array[:-1] + lcp[1:]]
        ) * (1 << level)
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 if there is none. ``values[0]`` must be 0."""
    nearest = np.where(values > 0, np.arange(len(values)) - 1, 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table for range minimum queries, where entry ``[k, i]`` is ``min(values[i : i + 2 ** k])``."""
    minima = np.tile(values, (len(values).bit_length(), 1))
    for level in range(1, len(minima)):
        half = 1 << (level - 1)
        np.minimum(
            minima[level - 1, :-half],
            minima[level - 1, half:],
            out=minima[level, :-half],
        )
    return minima
