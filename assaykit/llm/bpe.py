"""Byte-level byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Text is pre-tokenized into words, and each distinct word in a batch is encoded once. A short word
is stored as two contiguous arrays: its token boundaries and the merge ranks of adjacent tokens.
Each step scans for the lowest rank, deletes that boundary and updates the two neighbouring ranks.
The step is vectorized over all words with the same token count, one word per matrix row.

Scanning is quadratic in word length, so the rare long words use a heap to apply the same merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from assaykit.llm.batches import (
    iter_chunk_slices,
    list_array,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
)

# The standard pre-tokenization pattern of byte-level tokenizers.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHORT_WORD_BYTES = 96

_NO_MERGE = np.iinfo(np.int32).max
_DELETED = -1
_MAX_IDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokenizer: the bytes of each token id, ``merges`` by rank, and ``added`` token ids.

    Each merge is a row of three token ids: left, right and merged.
    """

    pieces: list[bytes]
    byte_ids: np.ndarray
    merges: np.ndarray
    added: Mapping[str, int]

    @classmethod
    def load(cls, path: str | Path) -> BytePairCodec:
        """Load a byte-level BPE file in ``tokenizers`` format, rejecting other tokenizer types.

        The file's truncation, padding and post-processing settings are ignored.
        """
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_byte_level(spec)
        vocab = spec["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        pieces = [b""] * (max([*vocab.values(), *added.values()]) + 1)
        for token, token_id in (vocab | added).items():
            is_added = token in added
            pieces[token_id] = (
                token.encode() if is_added else bytes(map(char_to_byte.get, token))
            )
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        merges = [
            [vocab[token] for token in (left, right, left + right)]
            for left, right in pairs
        ]
        byte_ids = [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        return cls(
            pieces,
            np.array(byte_ids, np.int32),
            np.array(merges, np.int32).reshape(-1, 3),
            added,
        )

    def encode(self, text: Column) -> Column:
        """Encode text as token ids without truncation; null or empty text gives an empty array.

        Added tokens are matched literally, and invalid UTF-8 is replaced with U+FFFD. Rank ties
        merge leftmost first. The result does not depend on other rows or columns.
        """
        return map_texts(make_valid_utf8(text), self.encode_texts, "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text; a null array gives an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for chunk in iter_chunk_slices(
                    _list_sizes(id_lists), _MAX_IDS_PER_BATCH
                ):
                    yield self.decode_ids(id_lists[chunk])

        return arrow_udf(decode_batches, "string")(ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the text's token ``ids`` and their ``decoded`` text.

        This uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
        """

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self.encode_texts(texts)
            return struct_array(ids=ids, decoded=self.decode_ids(ids))

        return map_texts(
            make_valid_utf8(text),
            encode_and_decode,
            "struct<ids array<int>, decoded string>",
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode one Arrow batch of texts; see ``encode``."""
        words, text_offsets = self._cut(texts, WORD_PATTERN)
        if newer_chars := _find_newer_unicode_chars(words.dictionary):
            pattern = regex.sub(
                r"\\p\{[LN]\}", lambda m: f"[{m[0]}--[{newer_chars}]]", WORD_PATTERN
            )
            words, text_offsets = self._cut(texts, f"(?V1){pattern}")
        ids, offsets = self._encode_words(words.dictionary)
        codes = words.indices.to_numpy()
        sizes = np.diff(offsets)[codes]
        return list_array(
            ids[concat_ranges(offsets[codes], sizes)],
            sizes_to_offsets(sizes)[text_offsets],
        )

    def decode_ids(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode one Arrow batch of token id lists; see ``decode``."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        indices = np.where((ids >= 0) & (ids < len(self.pieces)), ids, len(self.pieces))
        pieces = list_array(
            self._piece_array.take(indices), sizes_to_offsets(_list_sizes(id_lists))
        )
        joined = pc.binary_join(pieces, b"").to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in joined], pa.string()
        )

    def _cut(
        self, texts: pa.Array, pattern: str
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize texts into words and per-text offsets, keeping added tokens whole."""
        find_words = regex.compile(pattern).findall
        words = []
        offsets = [0]
        for text in texts.to_pylist():
            for i, segment in enumerate(self._added_pattern.split(text)):
                words += [segment] if i % 2 else find_words(segment)
            offsets.append(len(words))
        return pa.array(words, pa.string()).dictionary_encode(), np.array(offsets)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct words, returning the flattened token ids and per-word offsets."""
        lengths = pc.binary_length(words).to_numpy().copy()
        offsets = sizes_to_offsets(lengths)
        # A token's id is stored at its first byte; its remaining bytes are marked as deleted.
        ids = self.byte_ids[
            np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1])
        ]
        is_added = pc.is_in(words, pa.array(list(self.added), pa.string()))
        for i in pc.indices_nonzero(is_added).to_pylist():
            ids[offsets[i] : offsets[i + 1]] = _DELETED
            ids[offsets[i]], lengths[i] = self.added[words[i].as_py()], 1

        is_short = lengths <= SHORT_WORD_BYTES
        self._merge_short(ids, offsets[:-1][is_short], lengths[is_short])
        for i in np.flatnonzero(~is_short):
            self._merge_long(ids[offsets[i] : offsets[i + 1]])
        is_token = ids != _DELETED
        return ids[is_token], sizes_to_offsets(is_token)[offsets]

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply merges in place, adding each word once the matrix width shrinks to its length."""
        max_len = lengths.max(initial=1)
        byte_ranks = self._ranks(ids[:-1], ids[1:])
        bounds = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len - 1), np.int32)
        for num_tokens in range(max_len, 1, -1):
            new_bounds = (
                starts[lengths == num_tokens, None] + np.arange(num_tokens)
            ).astype(np.int32)
            bounds = np.concatenate([bounds, new_bounds])
            ranks = np.concatenate([ranks, byte_ranks[new_bounds[:, :-1]]])

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            active = np.flatnonzero(min_ranks != _NO_MERGE)
            merge_pos = merge_pos[active]
            rows = np.arange(len(active))
            ids[bounds[active, merge_pos]] = self.merges[min_ranks[active], 2]
            ids[bounds[active, merge_pos + 1]] = _DELETED
            bounds = _delete_cell_per_row(bounds[active], merge_pos + 1)
            ranks = _delete_cell_per_row(ranks[active], merge_pos)

            for pair_pos in (merge_pos - 1, merge_pos):
                in_range = (pair_pos >= 0) & (pair_pos < num_tokens - 2)
                row, left = rows[in_range], pair_pos[in_range]
                ranks[row, left] = self._ranks(
                    ids[bounds[row, left]], ids[bounds[row, left + 1]]
                )

    def _merge_long(self, word: np.ndarray) -> None:
        """Apply merges in place over a linked list of tokens, skipping stale heap entries."""
        rank_by_pair = self._rank_by_pair
        ids = [*word.tolist(), _DELETED]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        ranks = self._ranks(word[:-1], word[1:]).tolist()
        heap = [(rank, left) for left, rank in enumerate(ranks) if rank != _NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_pos[left]
            if rank_by_pair.get((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right] = int(self.merges[rank, 2]), _DELETED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for first, second in ((prev_pos[left], left), (left, next_pos[left])):
                if (rank := rank_by_pair.get((ids[first], ids[second]))) is not None:
                    heapq.heappush(heap, (rank, first))
        word[:] = ids[:-1]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pair_index.get_indexer(_hash_pairs(left, right))
        return np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32)

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(_hash_pairs(self.merges[:, 0], self.merges[:, 1]))

    @cached_property
    def _rank_by_pair(self) -> dict[tuple[int, int], int]:
        return {
            (left, right): rank
            for rank, (left, right, _) in enumerate(self.merges.tolist())
        }

    @cached_property
    def _piece_array(self) -> pa.Array:
        return pa.array([*self.pieces, b""])

    @cached_property
    def _added_pattern(self) -> regex.Pattern:
        longest_first = sorted(self.added, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )


def _find_newer_unicode_chars(words: pa.Array) -> str:
    """Find letters and digits that ``regex`` recognizes but Arrow's older Unicode tables do not.

    The ``tokenizers`` library does not recognize them either and splits on them as symbols.
    """
    unprintable_text = "".join(
        words.filter(pc.invert(pc.utf8_is_printable(words))).to_pylist()
    )
    alnum_chars = set(regex.findall(r"[\p{L}\p{N}]", unprintable_text))
    return "".join(char for char in alnum_chars if not pc.utf8_is_alnum(char).as_py())


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each id pair to a unique key. The odd multiplier spreads keys across hash buckets."""
    return left.astype(np.int64) * 0x9E3779B1 + right


def _list_sizes(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _delete_cell_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Delete one cell from each row, at that row's index in ``columns``."""
    num_rows, width = matrix.shape
    return matrix[np.arange(width) != columns[:, None]].reshape(num_rows, width - 1)


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes: visible Latin-1 as is, the rest from U+0100 onward."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _require_byte_level(spec: Mapping) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, model_options),
        *[
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in spec["added_tokens"]
        ],
    ]
    if any(unsupported):
        raise ValueError("Only plain byte-level BPE vocabularies are supported.")
