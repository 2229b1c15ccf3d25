"""Byte-pair encoding (BPE) and decoding with the vocabulary of a ``tokenizers`` JSON file.

The file's normaliser and pre-tokenizer split the text into words, and this module applies the merges. A short
word is stored as a contiguous array of token ids plus an array of merge ranks for adjacent pairs. Merging is
vectorised: all words of the same length are processed together as the rows of a matrix.
"""

import heapq
import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from glyphmill.errors import SettingsError
from glyphmill.llm.arrays import (
    build_list_column,
    sizes_to_offsets,
    concat_ranges,
    get_row_indices,
)
from glyphmill.llm.frames import Annotator, annotate
from glyphmill.llm.symbols import WordBatch, binary_column

MAX_FILE_BYTES = 64 << 20
SHORT_WORD = 64

# Per-task limits: the approximate bytes of text encoded at a time, and the maximum bytes of distinct text cached.
_SLICE_BYTES, _REMEMBERED_BYTES = 2 << 20, 4 << 20

_NO_MERGE = np.iinfo(np.int32).max


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text``, adding the token ids as ``ids`` and their count as ``n_tokens``.

    No truncation or padding is applied and no special tokens are inserted, but special tokens that appear in
    the text map to their ids. Null text produces no tokens. Each row is encoded independently.
    """
    tokenizer_broadcast = _broadcast_tokenizer(docs, tokenizer_path)

    def make_encoder() -> Annotator:
        encoder = Encoder(tokenizer_broadcast.value)
        return lambda texts: (ids := encoder.encode(texts), ids.value_lengths())

    return annotate(
        docs, ["text"], "ids array<int>, n_tokens long", make_encoder, _SLICE_BYTES
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, keeping special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. If the tokenizer file defines
    no decoder, the tokens are joined with spaces.
    """
    tokenizer_broadcast = _broadcast_tokenizer(df, tokenizer_path)
    return annotate(
        df, ["ids"], "decoded string", lambda: Decoder(tokenizer_broadcast.value).decode
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and then decode each text in one Python worker, to check what the tokenizer preserves.

    Adds ``n_tokens``, ``decoded`` and ``packed_ids`` (the ids as little-endian unsigned 32-bit integers).
    """
    tokenizer_broadcast = _broadcast_tokenizer(docs, tokenizer_path)

    def make_codec() -> Annotator:
        encoder = Encoder(tokenizer_broadcast.value)
        decoder = Decoder(tokenizer_broadcast.value)

        def encode_and_decode(texts: pa.Array) -> Sequence:
            ids = encoder.encode(texts)
            sizes = ids.value_lengths().to_numpy()
            values = ids.flatten().to_numpy().astype("<u4")
            return (
                sizes,
                *decoder.decode(ids),
                binary_column(values, 4 * sizes_to_offsets(sizes)),
            )

        return encode_and_decode

    return annotate(
        docs,
        ["text"],
        "n_tokens long, decoded string, packed_ids binary",
        make_codec,
        _SLICE_BYTES,
    )


def _broadcast_tokenizer(df: DataFrame, path: str) -> Broadcast:
    """Read a tokenizer file on the driver, validate that it uses only supported options, and broadcast it."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise SettingsError(f"{path} has more than {MAX_FILE_BYTES} bytes")
    tokenizer_json = Path(path).read_text("utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    added_tokens = config["added_tokens"]
    options = [
        model.get(name)
        for name in (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
        )
    ]
    options += [
        token[name]
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip")
    ]
    options += [token["normalized"] and config["normalizer"] for token in added_tokens]
    if model["type"] != "BPE" or model.get("ignore_merges") or any(options):
        raise SettingsError(f"{path} is not a plain BPE tokenizer")
    return df.sparkSession.sparkContext.broadcast(tokenizer_json)


def _build_text_processor(config: dict) -> Tokenizer:
    """Build a tokenizer with the configured normaliser, pre-tokenizer and decoder, but no vocabulary or merges."""
    return Tokenizer.from_str(
        json.dumps({**config, "model": {**config["model"], "vocab": {}, "merges": []}})
    )


class MergeTable:
    """Array-backed lookup tables for a vocabulary's character ids and merge ranks."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        chars = {token[0] for token in vocabulary if token}
        self._letter_ids = np.full((2, max(map(ord, chars)) + 2), -1, np.int32)
        for char in chars:
            self._letter_ids[:, ord(char)] = vocabulary.get(char, -1), vocabulary.get(
                char + suffix, -1
            )
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )
        self._rank_of = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._pairs, self._ranks = np.array(
            [*sorted(self._rank_of.items()), (1 << 62, _NO_MERGE)]
        ).T.copy()

    def apply(self, words: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each word, skipping out-of-vocabulary characters. Words must be non-empty."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        codes = np.minimum(codes, self._letter_ids.shape[1] - 1)
        offsets = sizes_to_offsets([len(word) for word in words])
        ids = self._letter_ids[0, codes]
        ids[offsets[1:] - 1] = self._letter_ids[1, codes[offsets[1:] - 1]]
        sizes = np.bincount(get_row_indices(offsets)[ids >= 0], minlength=len(words))
        ids = ids[ids >= 0]
        starts = sizes_to_offsets(sizes)[:-1]

        long_words = np.flatnonzero(sizes > SHORT_WORD)
        self._merge_short(ids, starts, sizes)
        for word in long_words:
            merged = self._merge_long(
                ids[starts[word] : starts[word] + sizes[word]].tolist()
            )
            ids[starts[word] : starts[word] + len(merged)], sizes[word] = merged, len(
                merged
            )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes).astype(np.int32), ids[concat_ranges(starts, sizes)]
        )

    def _merge_short(
        self, flat_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Apply merges to short words in place, batched by length. Each merge moves a word to the next batch down."""
        words = np.zeros(0, np.int64)
        ids = np.zeros((0, SHORT_WORD), np.int32)
        ranks = np.zeros((0, SHORT_WORD - 1), np.int32)
        for size in range(SHORT_WORD, 0, -1):
            new_words = np.flatnonzero(sizes == size)
            char_ids = flat_ids[starts[new_words, None] + np.arange(size)]
            words = np.concatenate([words, new_words])
            ids = np.concatenate([ids, char_ids])
            ranks = np.concatenate(
                [ranks, self._rank(char_ids[:, :-1], char_ids[:, 1:])]
            )

            done = ranks.min(axis=1, initial=_NO_MERGE) == _NO_MERGE
            (
                flat_ids[starts[words[done], None] + np.arange(size)],
                sizes[words[done]],
            ) = (ids[done], size)
            if size > 1:
                words, (ids, ranks) = words[~done], self._merge_once(
                    ids[~done], ranks[~done]
                )

    def _merge_once(
        self, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-rank pair in each row and recompute the ranks of the pairs on either side."""
        (n_words, n_ranks), rows, positions = (
            ranks.shape,
            np.arange(len(ranks)),
            ranks.argmin(axis=1),
        )
        ids = ids[np.arange(n_ranks + 1) != positions[:, None]].reshape(
            n_words, n_ranks
        )
        ids[rows, positions] = self._merged[ranks[rows, positions]]
        ranks = ranks[np.arange(n_ranks) != positions[:, None]].reshape(
            n_words, n_ranks - 1
        )
        for pair_positions in (positions - 1, positions):
            in_bounds = (pair_positions >= 0) & (pair_positions < n_ranks - 1)
            row = rows[in_bounds]
            left = pair_positions[in_bounds]
            ranks[row, left] = self._rank(ids[row, left], ids[row, left + 1])
        return ids, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE
        ).astype(np.int32)

    def _merge_long(self, char_ids: list[int]) -> list[int]:
        """Apply merges to a long word in the same order as ``_merge_short``, using a heap to avoid quadratic time."""
        ids, heap = [-1, *char_ids, -1], []
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(pos: int) -> int | None:
            return self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])

        def push_candidates(*positions: int) -> None:
            for pos in positions:
                if (rank := get_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(*range(1, len(char_ids)))
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                right = next_pos[pos]
                ids[pos], ids[right] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidates(prev_pos[pos], pos)
        return [token_id for token_id in ids if token_id >= 0]


class Encoder:
    """Per-task BPE encoder. If the tokenizer drops whitespace, ids are cached per whitespace-delimited chunk."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        processor = _build_text_processor(config)
        self._merges = MergeTable(config["model"])
        self._normalizer = processor.normalizer
        self._splitter = processor.pre_tokenizer
        added_tokens = sorted(
            config["added_tokens"], key=lambda token: -len(token["content"])
        )
        self._added = {
            token["content"]: index for index, token in enumerate(added_tokens)
        }
        self._added_ids = pa.array(
            [[token["id"]] for token in added_tokens], pa.list_(pa.int32())
        )
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, self._added)) or '(?!)'})"
        )
        self._drops_spaces = self._words("a \t\nb") == ["a", "b"] and not re.search(
            r"\s", "".join(self._added)
        )
        self._known, self._known_ids = pa.array([], pa.binary()), self._added_ids[:0]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._drops_spaces:
            return self._encode_chunks(texts.cast(pa.binary()).fill_null(b""))
        words = WordBatch(texts)
        chunks = pa.concat_arrays([self._known, words.strings()]).dictionary_encode()
        ids = pa.concat_arrays(
            [
                self._known_ids,
                self._encode_chunks(chunks.dictionary[len(self._known) :]),
            ]
        )
        ids_per_text = _concat_lists(
            ids.take(chunks.indices[len(self._known) :]), words.offsets
        )
        if chunks.dictionary.nbytes <= _REMEMBERED_BYTES:
            self._known, self._known_ids = chunks.dictionary, ids
        return ids_per_text

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Index the added tokens and distinct words, encode each word once, and concatenate the ids per chunk."""
        word_idx, indices, offsets = {}, [], [0]
        for chunk in chunks.to_pylist():
            for piece in self._added_pattern.split(chunk.decode(errors="replace")):
                if piece in self._added:
                    indices.append(self._added[piece])
                else:
                    indices += [
                        len(self._added) + word_idx.setdefault(w, len(word_idx))
                        for w in self._words(piece)
                    ]
            offsets.append(len(indices))
        ids = pa.concat_arrays([self._added_ids, self._merges.apply(list(word_idx))])
        return _concat_lists(ids.take(np.array(indices, np.int64)), np.array(offsets))

    def _words(self, text: str) -> list[str]:
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        words = (
            self._splitter.pre_tokenize_str(text) if self._splitter else [(text, None)]
        )
        return [word for word, _ in words if word]


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class Decoder:
    """Per-task decoder that converts token ids back to text."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        tokens = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
        self._tokens = pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens, default=0) + 2)],
            pa.string(),
        )
        self._decoder = _build_text_processor(config).decoder

    def decode(self, id_lists: pa.Array) -> Sequence:
        """Decode each list of token ids and return the texts as a single column."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        rows = pc.list_parent_indices(id_lists).filter(tokens.is_valid()).to_numpy()
        tokens_by_row = build_list_column(rows, tokens.drop_null(), len(id_lists))
        if self._decoder is None:
            return [pc.binary_join(tokens_by_row, " ")]
        return [[self._decoder.decode(row) for row in tokens_by_row.to_pylist()]]
