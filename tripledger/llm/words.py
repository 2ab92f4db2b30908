"""Vectorized word tokenization and hashing that avoids creating a Python object per word.

A word is a lowercased run of letters, marks and digits. Chinese and Japanese are written without
spaces, so each of their characters is treated as a word.
"""

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tripledger.llm.batches import places

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
# UTF-8 sequence length by lead byte, and the lead byte range of kana and ideographs.
_CHARACTER_BYTES = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), side="right")
_FIRST_IDEOGRAPH_BYTE = 0xE3
_LAST_IDEOGRAPH_BYTE = 0xE9
# Masks that keep the first 0 to 8 bytes of a little-endian integer.
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The multipliers of the SplitMix64 generator.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which each output bit depends on all input bits."""
    values = values * _MIX_MULTIPLIERS[0]
    values ^= values >> 32
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 29
    return values


def _is_separator(packed_char: int) -> bool:
    """Return True if the character, given as packed UTF-8 bytes, is not a letter, mark or digit."""
    return (
        unicodedata.category(packed_char.to_bytes(4, "little").decode()[0])[0]
        not in "LMN"
    )


class TokenizedTexts:
    """The words of a batch of texts, in order. Text i spans words `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: pa.Array) -> None:
        # Arrow's lowercasing maps each code point to a single one, preserving character offsets.
        lowercased = pc.utf8_lower(texts).cast(pa.large_binary())
        joined = bytearray(b" ").join([b"", *lowercased.to_pylist(), b" " * 8])
        self._bytes = np.frombuffer(joined, np.uint8)
        self._eights = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
        self._text_starts = np.cumsum(
            np.append(1, pc.binary_length(lowercased).to_numpy() + 1)
        )
        self._starts, self._ends = (
            self._edges(joined.translate(_IS_WORD_BYTE)).reshape(-1, 2).T
        )
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def _edges(self, is_word_byte: bytearray) -> np.ndarray:
        """Return word boundary offsets. Each distinct non-ASCII character is looked up once."""
        in_word = np.frombuffer(is_word_byte, bool)
        lead_offsets = np.flatnonzero(self._bytes >= 0xC0)
        lead_bytes = self._bytes[lead_offsets]
        sizes = _CHARACTER_BYTES[lead_bytes]
        codes, unique_chars = pd.factorize(
            self._eights[lead_offsets] & _BYTE_PREFIX_MASKS[sizes]
        )
        is_sep = np.array(
            [_is_separator(char) for char in unique_chars.tolist()], bool
        )[codes]
        in_word[
            np.repeat(lead_offsets[is_sep], sizes[is_sep]) + places(sizes[is_sep])
        ] = False
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1

        ideographs = lead_offsets[
            (lead_bytes >= _FIRST_IDEOGRAPH_BYTE) & (lead_bytes <= _LAST_IDEOGRAPH_BYTE)
        ]
        splits = np.union1d(ideographs, ideographs + 3)
        splits = splits[in_word[splits] & in_word[splits - 1]]
        return (
            np.sort(np.concatenate([boundaries, splits, splits]))
            if len(splits)
            else boundaries
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sizes(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return self._ends - self._starts

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end offsets within its text, in code points."""
        char_offsets = np.cumsum(self._bytes & 0xC0 != 0x80, dtype=np.int32)
        text_offsets = np.repeat(char_offsets[self._text_starts[:-1]], self.counts)
        return (
            char_offsets[self._starts] - text_offsets,
            char_offsets[self._ends] - text_offsets,
        )

    def keys(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        return self._hash(self.sizes())

    def stem_keys(self, num_chars: int) -> np.ndarray:
        """Hash each word's first `num_chars` characters, inverted to differ from full-word hashes."""
        ends = self._starts
        for _ in range(num_chars):
            ends = np.minimum(ends + _CHARACTER_BYTES[self._bytes[ends]], self._ends)
        return ~self._hash(ends - self._starts)

    def _hash(self, sizes: np.ndarray) -> np.ndarray:
        """Hash the first `sizes[i]` bytes of each word i, in 8-byte blocks."""
        hashes = mix64(
            self._eights[self._starts] & _BYTE_PREFIX_MASKS[np.minimum(sizes, 8)]
        )
        long_words = np.flatnonzero(sizes > 8)
        num_extra_blocks = (sizes[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, num_extra_blocks)
        offsets = 8 * (places(num_extra_blocks) + 1)
        blocks = self._eights[self._starts[word_indices] + offsets]
        blocks &= _BYTE_PREFIX_MASKS[np.minimum(sizes[word_indices] - offsets, 8)]
        np.add.at(hashes, word_indices, mix64(blocks) * (offsets + 1).astype(np.uint64))
        return hashes
