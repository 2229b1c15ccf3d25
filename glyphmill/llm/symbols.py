"""Represents a batch of texts as a flat sequence of symbols (bytes or words). Null text is treated as empty."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from glyphmill.llm.arrays import mix64, sizes_to_offsets, concat_ranges

# Regex character classes for word separators: ASCII whitespace, and all ASCII except digits and a-z.
WHITE_SPACE = r"\x20\x09-\x0D"
PUNCTUATION = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

# Word hashing is vectorised, eight bytes at a time. The rare words longer than this are hashed individually.
_LONG_WORD = 32


@dataclass(frozen=True)
class WordRule:
    """Settings for splitting text into words. Separators must be ASCII and include the space character."""

    separators: str
    lower_ascii: bool


PLAIN_WORDS = WordRule(WHITE_SPACE, lower_ascii=False)
LOWER_WORDS = WordRule(WHITE_SPACE, lower_ascii=True)
BARE_WORDS = WordRule(PUNCTUATION, lower_ascii=True)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert a string or binary column to a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def binary_column(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [
            data[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ],
        pa.binary(),
    )


class ByteBatch:
    """The bytes of a batch of texts. Text ``i`` spans bytes ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        encoded_texts = to_utf8_bytes(texts)
        self._data = b"".join(encoded_texts)
        self.values = np.frombuffer(self._data, np.uint8)
        self.offsets = sizes_to_offsets([len(text) for text in encoded_texts])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each byte."""
        return mix64(np.arange(256)).take(self.values)

    def excerpts(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the contents of the given byte ranges."""
        return _slice_bytes(self._data, starts, starts + sizes)


class WordBatch:
    """The words of a batch of texts. Text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]``.

    ``starts``, ``ends`` and ``text_starts`` are byte offsets into ``data``, where each text is followed by a space.
    """

    def __init__(self, texts: pa.Array, rule: WordRule = PLAIN_WORDS) -> None:
        encoded_texts = to_utf8_bytes(texts)
        data = b" ".join([b"", *encoded_texts, b" " * 8])
        self.data = data.lower() if rule.lower_ascii else data
        is_word_byte = np.ones(256, bool)
        is_word_byte[
            list(
                b"".join(re.findall(f"[{rule.separators}]".encode(), bytes(range(128))))
            )
        ] = False
        word_mask = np.frombuffer(self.data.translate(is_word_byte.tobytes()), bool)
        self._edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.text_starts = (
            sizes_to_offsets([len(text) + 1 for text in encoded_texts]) + 1
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
        sizes = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & masks[np.minimum(sizes, 8)]
        ) + sizes.astype(np.uint64)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD, 8):
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & masks[np.minimum(sizes[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending]) + chunk
            pending = pending[sizes[pending] > offset + 8]
        for index in pending.tolist():
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return mix64(hashes)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the words at ``indices``, or of all words by default."""
        indices = np.arange(len(self.starts)) if indices is None else indices
        return binary_column(self.data, np.append(self._edges, len(self.data))).take(
            2 * indices
        )

    def joined(self, indices: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Split the words at ``indices`` into groups of the given sizes and join each group with single spaces."""
        groups = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes).astype(np.int32), self.strings(indices)
        )
        return pc.binary_join(groups, b" ")

    def excerpts(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the text of the given word ranges, with words joined by single spaces."""
        return self.joined(concat_ranges(starts, sizes), sizes)
