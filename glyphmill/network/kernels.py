"""Layer arithmetic for one mini-batch inside a task.

Maps are laid out (height, width, channel, image). Neighbouring pixels of a row then form one
contiguous matrix, so a convolution is a few matrix products over views, with no patch copies.
Each layer returns its output and a function that takes the output's gradient, fills in the
gradients of the layer's tensors and returns the input's. Layers may overwrite what they are given.

A whole map is larger than a core's cache, so layers hand their maps on row by row. Each row passes
through all the layers between two batch normalisations before the next row is begun.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import islice

import numpy as np
from numpy.lib.stride_tricks import as_strided, sliding_window_view

from glyphmill.network.model import N_CLASSES, IMAGE_SIDE, Layer, Model
from glyphmill.network.scratch import (
    Allocator,
    BufferPool,
    SharedAllocator,
    allocate_aligned,
)

# Batch normalisation's variance guard and running-average rate, and the dropout probability.
NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1
DROPOUT_RATE = 0.1

# Dropout draws for this many values at a time, so that the draws stay in cache. One raw draw serves four.
_RANDOM_DRAWS = 1 << 15

# NumPy copies a broadcast operand that is shorter than its buffers. One pixel of a batch has about this many values.
_BUFFER_VALUES = 1024

Maps = np.ndarray
Tensors = dict[str, np.ndarray]


class _LazyMaps:
    """Maps that are computed as they are read, once and from the top. Each item of ``work`` finishes one row."""

    def __init__(self, maps: Maps, work: Iterable | None = None) -> None:
        self.maps = maps
        self._rows = (
            iter(maps)
            if work is None
            else (row for _, row in zip(work, maps, strict=True))
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        return self._rows

    def changed(self, change: Callable[..., object], *others: np.ndarray) -> _LazyMaps:
        """The maps after ``change`` has altered each row in place, given the same row of the ``others``."""
        return _LazyMaps(self.maps, map(change, self, *others))

    def whole(self) -> Maps:
        """Finish the remaining rows."""
        for _ in self:
            pass
        return self.maps


Step = tuple[_LazyMaps, Callable[[_LazyMaps, Tensors], _LazyMaps] | None]


@dataclass(frozen=True)
class _ExecutionMode:
    """Which gradients will be asked for. ``random`` switches on dropout and batch statistics."""

    own_gradients: bool = False
    input_gradient: bool = False
    random: np.random.Generator | None = None
    empty: Allocator = allocate_aligned
    shared: SharedAllocator = field(default_factory=lambda: BufferPool().shared)


@contextmanager
def _small_numpy_buffers() -> Iterator[None]:
    """Shorten NumPy's buffers in this thread, for the length of a block."""
    with np.errstate():
        np.setbufsize(_BUFFER_VALUES)
        yield


def _copy(x: Maps, empty: Allocator, border: tuple[int, int] = (0, 0)) -> Maps:
    """A contiguous copy of ``x``, inside a border of zeros if one is asked for."""
    rows, columns = border
    height, width = x.shape[:2]
    out = empty((height + 2 * rows, width + 2 * columns, *x.shape[2:]), x.dtype)
    out[:rows] = out[rows + height :] = out[:, :columns] = out[:, columns + width :] = 0
    out[rows : rows + height, columns : columns + width] = x
    return out


def _prefetch(row: np.ndarray) -> None:
    """Read a row in order, which brings it into cache sooner than the scattered reads of a matrix product do."""
    row.max()


def _sliding_window_view(x: Maps, columns: int) -> np.ndarray:
    """A view in which each position holds the channels of ``columns`` neighbouring pixels."""
    height, width, channels, n = x.shape
    strides = x.itemsize * np.array([width * channels * n, channels * n, n, 1])
    return as_strided(x, (height, width - columns + 1, columns * channels, n), strides)


def _kernel_taps(kernel: np.ndarray) -> np.ndarray:
    """One (out, columns * in) matrix per kernel row."""
    out, _, rows, _ = kernel.shape
    return np.ascontiguousarray(kernel.transpose(2, 0, 3, 1)).reshape(rows, out, -1)


def _correlate(strips: _LazyMaps, taps: np.ndarray, mode: _ExecutionMode) -> _LazyMaps:
    """Sum the products of each kernel row. An output row is made as soon as its last input row is there."""
    given = strips.maps
    height, width, _, n = given.shape
    y = mode.empty((height - len(taps) + 1, width, taps.shape[1], n), given.dtype)
    [part] = mode.shared([y.shape[1:]], y.dtype)

    def work() -> Iterator[None]:
        for i, _ in enumerate(islice(strips, len(taps) - 1, None)):
            row = np.matmul(taps[0], given[i], out=y[i])
            for k in range(1, len(taps)):
                row += np.matmul(taps[k], given[i + k], out=part)
            yield

    return _LazyMaps(y, work())


def _channel_sums(x: Maps) -> np.ndarray:
    flat = x.reshape(-1, x.shape[2] * x.shape[3])
    return (np.ones(len(flat), x.dtype) @ flat).reshape(x.shape[2:]).sum(axis=1)


def _product_sums(x: _LazyMaps, times: Maps, mode: _ExecutionMode) -> np.ndarray:
    """Finish ``x``, and sum its products with ``times`` per channel. The first term carries the sums so far."""
    [terms] = mode.shared([(times.shape[1] + 1, *times.shape[2:])], times.dtype)
    sums = mode.empty(times.shape[2:], times.dtype)
    sums[:] = 0
    for row, other in zip(x, times):
        terms[0] = sums
        np.multiply(row, other, out=terms[1:])
        terms.sum(axis=0, out=sums)
    return sums.sum(axis=1)


def _broadcast_per_channel(values: np.ndarray, x: Maps) -> np.ndarray:
    """The values spread over one pixel of ``x``, which is small enough to stay in the nearest cache."""
    pixel = allocate_aligned(x.shape[2:], values.dtype)
    pixel[:] = values[:, None]
    return pixel


def _apply_mask(values: Maps, mask: np.ndarray, out: Maps) -> Maps:
    """Zero the values outside the mask. NumPy turns bytes into floats faster than it does booleans."""
    return np.multiply(values, mask.view(np.uint8), out=out)


def _prepare_conv_operands(
    x: _LazyMaps, kernel: np.ndarray, empty: Allocator
) -> tuple[_LazyMaps, np.ndarray]:
    """Strips and taps whose ``_correlate`` is the convolution, in the cheapest form for the shapes."""
    out, inputs, rows, columns = kernel.shape
    n = x.maps.shape[3]
    if x.maps.shape[:2] == (rows, columns):
        return _LazyMaps(x.whole().reshape(1, 1, -1, n)), kernel.transpose(
            0, 2, 3, 1
        ).reshape(1, out, -1)
    if inputs == 1:
        # One channel makes thin strips; whole patches are cheap to copy and multiply better.
        windows = sliding_window_view(x.whole()[:, :, 0], (rows, columns), axis=(0, 1))
        patches = _copy(np.moveaxis(windows, 2, -1), empty)
        return _LazyMaps(patches.reshape(*patches.shape[:2], -1, n)), kernel.reshape(
            1, out, -1
        )
    return _LazyMaps(_sliding_window_view(x.maps, columns), x), _kernel_taps(kernel)


def _conv_input_gradient(
    dy: _LazyMaps, kernel: np.ndarray, dx: Maps, mode: _ExecutionMode
) -> _LazyMaps:
    """Spread each row of ``dy`` over the rows of ``dx`` that it came from. Only that one row is given a border.

    No row of ``dx`` is written before the same row of ``dy`` has been read, so ``dx`` may be the layer's input.
    """
    _, inputs, rows, columns = kernel.shape
    if dy.maps.shape[:2] == (1, 1):
        return _LazyMaps(
            (_kernel_taps(kernel).swapaxes(1, 2) @ dy.whole()[0, 0]).reshape(
                rows, columns, inputs, -1
            )
        )
    taps = _kernel_taps(kernel[:, :, ::-1, ::-1].swapaxes(0, 1))
    if rows * columns == 1:
        return _LazyMaps(
            dx, (np.matmul(taps[0], row, out=out) for row, out in zip(dy, dx))
        )
    border, width = columns - 1, dx.shape[1]
    [bordered] = mode.shared([(width + border, *dy.maps.shape[2:])], dx.dtype)
    strips = _sliding_window_view(bordered[None], columns)[0]
    begun = mode.empty((rows - 1, *dx.shape[1:]), dx.dtype)
    begun[:] = 0

    def work() -> Iterator[None]:
        for row, out in zip(dy, dx):
            bordered[:border] = bordered[width:] = 0
            bordered[border:width] = row
            for k, sums in enumerate([out, *begun]):
                np.matmul(taps[-1 - k], strips, out=sums)
                if k < len(begun):
                    sums += begun[k]
            yield
        yield from map(np.copyto, dx[len(dy.maps) :], begun)

    return _LazyMaps(dx, work())


def _conv(x: _LazyMaps, layer: Layer, tensors: Tensors, mode: _ExecutionMode) -> Step:
    out, inputs, rows, columns = layer.shape
    kernel = tensors["weight"].reshape(layer.shape)
    pad = layer.padding
    padded = _LazyMaps(_copy(x.whole(), mode.empty, border=(pad, pad))) if pad else x
    strips, taps = _prepare_conv_operands(padded, kernel, mode.empty)
    y = _correlate(strips, taps, mode)
    if layer.biased:
        bias = _broadcast_per_channel(tensors["bias"], y.maps)
        y = y.changed(lambda row: np.add(row, bias, out=row))

    def own_gradients(dy: _LazyMaps, gradients: Tensors) -> Iterator[None]:
        total = 0
        shapes = dy.maps[0].swapaxes(1, 2).shape, (
            len(taps),
            *strips.maps.shape[1:3],
            out,
        )
        turned, products = mode.shared(shapes, kernel.dtype)
        stored = strips.maps if inputs == 1 else padded.maps
        for i, row in enumerate(dy):
            turned[:] = row.swapaxes(1, 2)
            _prefetch(stored[i + len(taps) - 1])
            total += np.matmul(
                strips.maps[i : i + len(taps)], turned, out=products
            ).sum(axis=1)
            yield
        gradients["weight"][:] = (
            total.reshape(rows, columns, inputs, out).transpose(3, 2, 0, 1).ravel()
        )
        if layer.biased:
            gradients["bias"][:] = _channel_sums(dy.maps)

    def back(dy: _LazyMaps, gradients: Tensors) -> _LazyMaps:
        dy = _LazyMaps(dy.maps, own_gradients(dy, gradients))
        if not mode.input_gradient:
            return dy
        dx = _conv_input_gradient(dy, kernel, padded.maps, mode)
        return (
            _LazyMaps(_copy(dx.whole()[pad:-pad, pad:-pad], mode.empty)) if pad else dx
        )

    return y, back


def _relu(x: _LazyMaps, layer: Layer, tensors: Tensors, mode: _ExecutionMode) -> Step:
    zeros = _broadcast_per_channel(np.zeros(x.maps.shape[2], x.maps.dtype), x.maps)
    if not mode.input_gradient:
        return x.changed(lambda row: np.maximum(row, zeros, out=row)), lambda dy, _: dy
    active = mode.empty(x.maps.shape, bool)

    def rectify(row: np.ndarray, mask: np.ndarray) -> None:
        np.greater(row, 0, out=mask)
        np.maximum(row, zeros, out=row)

    return x.changed(rectify, active), lambda dy, _: dy.changed(
        _apply_mask, active, dy.maps
    )


def _scale_and_shift(
    x: Iterable[np.ndarray], scale: np.ndarray, shift: np.ndarray, out: Maps
) -> _LazyMaps:
    scaled = _LazyMaps(
        out, (np.multiply(given, scale, out=row) for given, row in zip(x, out))
    )
    return scaled.changed(lambda row: np.add(row, shift, out=row))


def _batchnorm(
    given: _LazyMaps, layer: Layer, tensors: Tensors, mode: _ExecutionMode
) -> Step:
    x = given.maps
    if not mode.own_gradients:
        factor = tensors["weight"] / np.sqrt(tensors["running_var"] + NORM_EPSILON)
        offset = tensors["bias"] - factor * tensors["running_mean"]
        return (
            _scale_and_shift(
                given,
                _broadcast_per_channel(factor, x),
                _broadcast_per_channel(offset, x),
                x,
            ),
            None,
        )
    given.whole()
    count = x.size // x.shape[2]
    training = mode.random is not None
    mean = _channel_sums(x) / count if training else tensors["running_mean"]
    centre = _broadcast_per_channel(mean, x)
    if training:
        variance = (
            _product_sums(
                _LazyMaps(x).changed(lambda row: np.subtract(row, centre, out=row)),
                x,
                mode,
            )
            / count
        )
        unbiased = variance * (count / max(count - 1, 1))
        tensors["running_mean"] += NORM_MOMENTUM * (mean - tensors["running_mean"])
        tensors["running_var"] += NORM_MOMENTUM * (unbiased - tensors["running_var"])
    else:
        x -= centre
        variance = tensors["running_var"]
    spread = np.sqrt(variance + NORM_EPSILON)
    scale = _broadcast_per_channel(tensors["weight"] / spread, x)
    y = _scale_and_shift(
        x,
        scale,
        _broadcast_per_channel(tensors["bias"], x),
        mode.empty(x.shape, x.dtype),
    )

    def back(dy: _LazyMaps, gradients: Tensors) -> _LazyMaps:
        gradients["weight"][:] = _product_sums(dy, x, mode) / spread
        gradients["bias"][:] = _channel_sums(dy.maps)
        slope = _broadcast_per_channel(gradients["weight"] / spread / count, x)
        level = _broadcast_per_channel(gradients["bias"] / count, x)

        def pass_back(row: np.ndarray, centred: np.ndarray) -> None:
            if training:
                centred *= slope
                centred += level
                row -= centred
            row *= scale

        return _LazyMaps(dy.maps).changed(pass_back, x)

    return y, back


def _dropout(
    x: _LazyMaps, layer: Layer, tensors: Tensors, mode: _ExecutionMode
) -> Step:
    if mode.random is None:
        return x, lambda dy, _: dy
    kept = mode.empty(x.maps.shape, bool)
    for part in np.split(
        kept.reshape(-1), range(_RANDOM_DRAWS, kept.size, _RANDOM_DRAWS)
    ):
        draws = mode.random.bit_generator.random_raw(-(-part.size // 4)).view(
            np.uint16
        )[: part.size]
        np.greater_equal(draws, math.ceil(DROPOUT_RATE * 2**16), out=part)

    def thin(row: np.ndarray, mask: np.ndarray) -> None:
        _apply_mask(row, mask, row)
        row *= 1 / (1 - DROPOUT_RATE)

    return x.changed(thin, kept), lambda dy, _: dy.changed(thin, kept)


def _window_cells(x: Maps, window: tuple[int, ...]) -> list[Maps]:
    """For each place in the pooling window, in reading order, a view of it in every window."""
    rows, columns = window
    whole = x[: x.shape[0] // rows * rows, : x.shape[1] // columns * columns]
    return [whole[i::rows, j::columns] for i in range(rows) for j in range(columns)]


def _zero_margin(x: Maps, window: tuple[int, ...]) -> Maps:
    """Zero the last rows and columns that no pooling window covers."""
    rows, columns = window
    x[x.shape[0] // rows * rows :] = x[:, x.shape[1] // columns * columns :] = 0
    return x


def _maxpool(
    x: _LazyMaps, layer: Layer, tensors: Tensors, mode: _ExecutionMode
) -> Step:
    cells = _window_cells(x.maps, layer.shape)
    rows = layer.shape[0]
    y = mode.empty(cells[0].shape, x.maps.dtype)
    winners = mode.empty(
        (len(y), len(cells) if mode.input_gradient else 0, *y.shape[1:]), bool
    )

    def pool() -> Iterator[None]:
        for _, row, masks, *given in zip(
            islice(x, rows - 1, None, rows), y, winners, *cells
        ):
            row[:] = given[0]
            for cell in given[1:]:
                np.maximum(row, cell, out=row)
            undecided = np.ones(row.shape, bool)
            for cell, won in zip(given, masks):
                np.equal(cell, row, out=won)
                won &= undecided
                undecided ^= won
            yield

    def unpool(dy: _LazyMaps) -> Iterator:
        _zero_margin(x.maps, layer.shape)
        for row, masks, *given in zip(dy, winners, *cells):
            for cell, won in zip(given, masks):
                _apply_mask(row, won, cell)
            yield from range(rows)
        yield from range(len(x.maps) % rows)

    return _LazyMaps(y, pool()), lambda dy, _: _LazyMaps(x.maps, unpool(dy))


def _avgpool(
    x: _LazyMaps, layer: Layer, tensors: Tensors, mode: _ExecutionMode
) -> Step:
    cells = _window_cells(x.whole(), layer.shape)

    def back(dy: _LazyMaps, _: Tensors) -> _LazyMaps:
        share = dy.whole() / len(cells)
        for cell in cells:
            cell[:] = share
        return _LazyMaps(_zero_margin(x.maps, layer.shape))

    return _LazyMaps(_copy(sum(cells) / len(cells), mode.empty)), back


_LAYER_FUNCTIONS = {
    "conv": _conv,
    "relu": _relu,
    "batchnorm": _batchnorm,
    "dropout": _dropout,
    "maxpool": _maxpool,
    "avgpool": _avgpool,
}


def _to_feature_maps(model: Model, images: np.ndarray, empty: Allocator) -> Maps:
    x = empty((IMAGE_SIDE, IMAGE_SIDE, 1, len(images)), model.weights.dtype)
    x.reshape(-1, len(images))[:] = images.T
    return x


def activations(model: Model, images: np.ndarray) -> Iterator[np.ndarray]:
    """The input and then each layer's output as (image, channel, height, width), for inference.

    A yielded array is valid only until the next one is asked for.
    """
    x = _to_feature_maps(model, images, allocate_aligned)
    yield x.transpose(3, 2, 0, 1)
    for layer, tensors in zip(model.layers, model.tensors()):
        with _small_numpy_buffers():
            x = _LAYER_FUNCTIONS[layer.kind](
                _LazyMaps(x), layer, tensors, _ExecutionMode()
            )[0].whole()
        yield x.transpose(3, 2, 0, 1)


def layer_output(model: Model, images: np.ndarray, depth: int) -> np.ndarray:
    """What ``activations`` gives for layer ``depth``, sooner, since the maps before it are handed on row by row.

    The array is part of the model's working memory, and valid only until the model is used again.
    """
    mode = _ExecutionMode(empty=model.scratch.next_step(), shared=model.scratch.shared)
    with _small_numpy_buffers():
        x = _LazyMaps(_to_feature_maps(model, images, mode.empty))
        for layer, tensors in zip(model.layers[: depth + 1], model.tensors()):
            x, _ = _LAYER_FUNCTIONS[layer.kind](x, layer, tensors, mode)
        return x.whole().transpose(3, 2, 0, 1)


def loss_and_gradient(
    model: Model,
    images: np.ndarray,
    labels: np.ndarray,
    random: np.random.Generator | None = None,
) -> tuple[float, np.ndarray]:
    """Mean negative log-likelihood of a batch, and its gradient laid out like ``model.weights``.

    With ``random`` this is a training step: dropout is on, batch normalisation uses the batch's
    statistics, and ``model.running`` is moved in place.
    """
    with _small_numpy_buffers():
        return _forward_backward(model, images, labels, random)


def _forward_backward(
    model: Model,
    images: np.ndarray,
    labels: np.ndarray,
    random: np.random.Generator | None,
) -> tuple[float, np.ndarray]:
    empty = model.scratch.next_step()
    shared = model.scratch.shared
    x = _LazyMaps(_to_feature_maps(model, images, empty))
    tape = []
    for layer, tensors in zip(model.layers, model.tensors()):
        mode = _ExecutionMode(
            own_gradients=True,
            input_gradient=bool(tape),
            random=random,
            empty=empty,
            shared=shared,
        )
        x, back = _LAYER_FUNCTIONS[layer.kind](x, layer, tensors, mode)
        tape.append(back)

    scores = x.whole().transpose(2, 0, 1, 3)
    shifted = scores.reshape(N_CLASSES, -1) - scores.max(axis=(0, 1, 2))
    log_probs = shifted - np.log(np.exp(shifted).sum(axis=0))
    labelled = labels, np.arange(len(labels))
    error = np.exp(log_probs)
    error[labelled] -= 1
    dy = _LazyMaps(
        _copy((error / len(labels)).reshape(scores.shape).transpose(1, 2, 0, 3), empty)
    )

    gradient = replace(model, weights=np.empty_like(model.weights))
    for tensors in reversed(gradient.tensors()):
        dy = tape.pop()(dy, tensors)
    dy.whole()
    return -float(log_probs[labelled].mean()), gradient.weights
