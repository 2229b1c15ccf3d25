"""NumPy utilities for ragged arrays, stored as flat values plus row start offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS_TYPE = "array<struct<start: long, end: long>>"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def get_row_indices(
    offsets: np.ndarray, positions: np.ndarray | None = None
) -> np.ndarray:
    """Return the row index of each position, or of every flat value if ``positions`` is omitted."""
    if positions is None:
        return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.searchsorted(offsets, positions, side="right") - 1


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key differs from its previous element."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def _doubling_steps(window_size: int) -> list[int]:
    """Return the increments that grow a window from size 1 to ``window_size``, at most doubling it per step."""
    return [
        min(1 << level, window_size - (1 << level))
        for level in range((window_size - 1).bit_length())
    ]


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``window_size`` hashes."""
    steps = _doubling_steps(window_size)
    for step, multiplier in zip(
        steps, mix64(np.arange(len(steps))) | np.uint64(1), strict=True
    ):
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes = combined
    return hashes


def window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``window_size`` values."""
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def build_list_column(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group values into an Arrow list array of ``n_rows`` rows. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


class Cover:
    """The union of spans over a ragged array. Input spans may overlap but must not cross row boundaries."""

    def __init__(
        self, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        order = np.argsort(starts, kind="stable")
        order = order[starts[order] < ends[order]]
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        row_indices = get_row_indices(offsets, starts)
        is_start = run_starts(row_indices)
        is_start[1:] |= starts[1:] > max_ends[:-1]
        self._offsets = offsets
        self.rows = row_indices[is_start]
        self.starts = starts[is_start]
        self.ends = max_ends[np.roll(is_start, -1)]

    @classmethod
    def of_column(cls, offsets: np.ndarray, spans: pa.Array) -> "Cover":
        """Build a ``Cover`` from a ``SPANS_TYPE`` column, clipping each span to the end of its row."""
        row_indices = pc.list_parent_indices(spans).to_numpy()
        flat_spans = spans.flatten()
        starts, ends = (
            offsets[row_indices] + flat_spans.field(name).to_numpy()
            for name in ("start", "end")
        )
        return cls(offsets, starts, np.minimum(ends, offsets[row_indices + 1]))

    def sizes(self) -> np.ndarray:
        """Return the number of covered values in each row."""
        return np.bincount(
            self.rows, self.ends - self.starts, len(self._offsets) - 1
        ).astype(np.int64)

    def outside(self) -> np.ndarray:
        """Return a mask that is true for each value not covered by any span."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel(), self._offsets[-1:]]
        )
        return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))

    def spans(self) -> pa.ListArray:
        """Return each row's merged spans as a ``SPANS_TYPE`` column, with offsets relative to the row start."""
        row_starts = self._offsets[self.rows]
        spans = pa.StructArray.from_arrays(
            [self.starts - row_starts, self.ends - row_starts], ["start", "end"]
        )
        return build_list_column(self.rows, spans, len(self._offsets) - 1)
