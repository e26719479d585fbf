"""Executor-side helpers for vectorized tokenization and word hashing. A null text has no words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quaystar.llm.arrays import RaggedArray, mix64

SPACE = 0x20
# An odd multiplier that makes the hash of a word sequence depend on word order.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte translation tables that lowercase A-Z and map word delimiters to spaces.
_WHITESPACE_TRANSLATION = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
_PUNCTUATION_TRANSLATION = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the bytes of each string or binary value."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words. ``text`` holds each text's bytes, with spaces around every word."""

    text: RaggedArray
    starts: RaggedArray
    lengths: np.ndarray

    @classmethod
    def between_white_space(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace and lowercase A-Z."""
        return cls._split(texts, _WHITESPACE_TRANSLATION)

    @classmethod
    def of_letters(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercased runs of letters and digits in any script."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
        )
        return cls._split(normalized, _PUNCTUATION_TRANSLATION)

    @classmethod
    def _split(cls, texts: pa.Array, translation: bytes) -> TokenizedTexts:
        padded = utf8_bytes(
            pc.binary_join_element_wise(
                "", texts.cast(pa.string()).fill_null(""), "", " "
            )
        )
        data = np.frombuffer(padded.values.tobytes().translate(translation), np.uint8)
        in_word = data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        starts_by_text = RaggedArray(starts, np.searchsorted(starts, padded.offsets))
        return cls(
            padded.with_values(data), starts_by_text, boundaries[1::2] - boundaries[::2]
        )

    def hashes(self, max_bytes: int | None = None) -> RaggedArray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes, grouped by text."""
        starts = self.starts.values
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        data = np.concatenate([self.text.values, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        hashes = (
            mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        chunk_ids = RaggedArray.ranges(
            np.ones_like(long_words), (lengths[long_words] - 1) // 8
        )
        word_ids = long_words[chunk_ids.owners]
        offsets = chunk_ids.values * 8
        chunks = (
            windows[starts[word_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        hashes[long_words] += chunk_ids.with_values(
            mix64(mix64(chunks) + offsets.astype(np.uint64))
        ).sums()
        return self.starts.with_values(mix64(hashes))
