"""Vectorized tokenization and hashing of Arrow text columns, without per-token Python objects."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_letters, digits, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyline.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)


def build_byte_table(
    char_classes: Mapping[str, int], other_ascii: int, beyond_ascii: int
) -> bytes:
    """Build a ``bytes.translate`` table that maps each byte to its character class."""
    class_by_byte = {
        ord(char): char_class
        for chars, char_class in char_classes.items()
        for char in chars
    }
    return bytes(
        [class_by_byte.get(byte, other_ascii) for byte in range(128)]
        + [beyond_ascii] * 128
    )


_GAP, _WORD, _SYMBOL = range(3)
_WHITESPACE_TABLE = build_byte_table({whitespace: _GAP}, _WORD, _WORD)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# UTF-8 lead byte and sequence length for U+0080-00BF and U+2000-2FFF (punctuation and symbols).
_MULTIBYTE_SYMBOLS = ((0xC2, 2), (0xE2, 3))


class Tokens(NamedTuple):
    """Token byte ranges in ``data``. Texts are delimited by byte ``bounds`` and token ``offsets``."""

    data: bytes
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each token, reading eight bytes at a time."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) >> 3
        byte_offsets = concat_ranges(0, block_counts, 8)
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        blocks = uint64_view[np.repeat(self.starts, block_counts) + byte_offsets]
        blocks &= _LOW_BYTE_MASKS.take(
            np.minimum(np.repeat(lengths, block_counts) - byte_offsets, 8)
        )
        blocks += (byte_offsets + 1).view(np.uint64) * GOLDEN_RATIO_64
        prefix_sums = np.cumulative_sum(mix64(blocks), include_initial=True)
        return np.diff(prefix_sums.take(counts_to_offsets(block_counts)))

    def code_points(self, text_index: int) -> np.ndarray:
        """Return token start and end positions as code point offsets within the given text."""
        byte_start, byte_end = self.bounds[text_index : text_index + 2]
        token_slice = slice(*self.offsets[text_index : text_index + 2])
        continuations = np.flatnonzero(
            np.frombuffer(self.data[byte_start:byte_end], np.uint8) >> 6 == 0b10
        )
        positions = (
            np.stack([self.starts[token_slice], self.ends[token_slice]]) - byte_start
        )
        return positions - np.searchsorted(continuations, positions)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and byte offsets of ``texts``, which must be non-null."""
    _, offsets, data = (texts := texts.cast(pa.large_string())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def tokenize_whitespace(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace without normalizing the tokens."""
    data, bounds = to_utf8_buffer(texts)
    return _tokenize_by_byte_class(
        data, bounds, np.frombuffer(data.translate(_WHITESPACE_TABLE), np.uint8)
    )


def tokenize_words(texts: pa.Array, symbols: bool = False) -> Tokens:
    """Split texts into lowercase alphanumeric runs, plus punctuation runs if ``symbols`` is set."""
    data, bounds = to_utf8_buffer(pc.utf8_lower(texts))
    symbol_class = _SYMBOL if symbols else _GAP
    table = build_byte_table(
        {whitespace: _GAP, ascii_letters + digits: _WORD}, symbol_class, _WORD
    )
    byte_classes = np.frombuffer(bytearray(data.translate(table)), np.uint8)
    for lead_byte, length in _MULTIBYTE_SYMBOLS:
        symbol_starts = np.flatnonzero(np.frombuffer(data, np.uint8) == lead_byte)
        byte_classes[symbol_starts[:, None] + np.arange(length)] = symbol_class
    return _tokenize_by_byte_class(data, bounds, byte_classes)


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-token shingles and their per-text offsets.

    A text with fewer than ``width`` tokens yields one shingle; a text with no tokens yields none.
    """
    token_counts = np.diff(offsets)
    shingle_counts = np.maximum(token_counts - width + 1, np.minimum(token_counts, 1))
    padded_offsets = counts_to_offsets(token_counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], token_counts)] = hashes
    rolling_hashes = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift - width]
    return mix64(
        rolling_hashes.take(concat_ranges(padded_offsets[:-1], shingle_counts))
    ), counts_to_offsets(shingle_counts)


def count_values_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct values, their counts, and the per-text offsets into both."""
    encoded = pc.dictionary_encode(pa.array(values))
    packed = offsets_to_segment_ids(offsets) << 32 | encoded.indices.to_numpy()
    pairs, counts = np.unique(packed, return_counts=True)
    distinct_values = encoded.dictionary.to_numpy().take(pairs & 0xFFFFFFFF)
    return (
        distinct_values,
        counts,
        np.searchsorted(pairs, np.arange(len(offsets)) << 32),
    )


def _tokenize_by_byte_class(
    data: bytes, bounds: np.ndarray, byte_classes: np.ndarray
) -> Tokens:
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[bounds] = True
    run_offsets = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes.take(run_offsets[:-1]) != _GAP)
    starts = run_offsets.take(token_runs)
    return Tokens(
        data,
        bounds,
        starts,
        run_offsets.take(token_runs + 1),
        np.searchsorted(starts, bounds),
    )
