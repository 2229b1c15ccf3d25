"""Reusable scratch buffers for the feature maps of a mini-batch."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import count

import numpy as np

_CACHE_LINE = 64

Allocator = Callable[[tuple[int, ...], np.dtype], np.ndarray]
SharedAllocator = Callable[[Sequence[tuple[int, ...]], np.dtype], list[np.ndarray]]


def allocate_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned array. Alignment makes small matrix multiplications much faster."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.empty(n_bytes + _CACHE_LINE, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE
    return buffer[offset : offset + n_bytes].view(dtype).reshape(shape)


class BufferPool:
    """Reuses buffers across steps to avoid the page faults caused by allocating on every step."""

    def __init__(self) -> None:
        self._buffers: dict[int, np.ndarray] = {}

    def __getstate__(self) -> dict:
        """Exclude the buffers from pickling so they are not broadcast with the model."""
        return {"_buffers": {}}

    def next_step(self) -> Allocator:
        """Return an allocator like ``allocate_aligned`` whose nth call reuses the previous step's nth buffer."""
        slots = count()
        return lambda shape, dtype: self._view(next(slots), shape, dtype)

    def shared(
        self, shapes: Sequence[tuple[int, ...]], dtype: np.dtype
    ) -> list[np.ndarray]:
        """Return arrays for temporary values. All callers share the same memory so that it stays in cache."""
        return [self._view(-slot, shape, dtype) for slot, shape in enumerate(shapes, 1)]

    def _view(self, key: int, shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
        n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
        if key not in self._buffers or self._buffers[key].size < n_bytes:
            self._buffers[key] = allocate_aligned((n_bytes,), np.uint8)
        return self._buffers[key][:n_bytes].view(dtype).reshape(shape)
