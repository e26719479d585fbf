"""Byte-level byte-pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is a valid encoding of its own bytes
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Each prefix of a text therefore has exactly one
valid last token: the suffix that forms a valid pair with the last token of the preceding prefix. A table of these
represents the encodings of all prefixes. Appending bytes only extends it, and an edit only recomputes nearby entries.

Token ids match tiktoken's for the same ranks and ``SPLIT_PATTERN``, without special tokens.
tiktoken is used only to detect which characters its Unicode version supports, not to encode documents.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystar.llm.arrays import RaggedArray, text_udf
from quaystar.llm.words import SPACE, utf8_bytes

# Pre-tokenisation pattern. Each match is a piece, and tokens never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Each distinct piece is encoded once per batch of this size.
BATCH_LIMITS = {"max_bytes": 16 << 20, "max_rows": 1 << 16}
_PAIR_CACHE_SIZE = 500_000
_NO_MERGE_RANK = sys.maxsize
# A character that is not a letter, number or whitespace in any Unicode version.
_PLACEHOLDER_SYMBOL = "\ufffd"
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_START_WHITE_SPACE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


class BytePairCodec:
    """A BPE encoder and decoder over a byte-string vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        self.ranks = dict(ranks)
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        self._too_new = _unsupported_chars_pattern()
        self._longest_ending: dict[bytes, int] = {}
        for token in sorted(ranks, key=len):
            self._longest_ending[token[-3:]] = len(token)
        self._histories: dict[int, list[tuple[int, bytes, bytes]]] = {}
        self._pairs: dict[int, bool] = {}

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> BytePairCodec:
        """Load a ``.tiktoken`` file of base64 tokens and ranks from ``directory``, which defaults to TOKENIZER_DIR."""
        lines = (
            (Path(directory or os.environ["TOKENIZER_DIR"]) / name)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. A null text gives an empty list."""
        phrases, text_offsets = _split_phrases(texts)
        pieces, phrase_offsets = _pretokenize(phrases.dictionary, self._too_new)
        ids_by_piece = self._encode_pieces(pieces.dictionary.cast(pa.binary()))
        ids_by_phrase = _concat_lists(ids_by_piece.take(pieces.indices), phrase_offsets)
        return _concat_lists(ids_by_phrase.take(phrases.indices), text_offsets)

    def decode(self, ids: pa.Array) -> pa.BinaryArray:
        """Decode each list of ids to bytes. A null list gives empty bytes; an unknown id raises ``ValueError``."""
        flat_ids = pc.list_flatten(ids)
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = pa.array(self.tokens, pa.large_binary()).take(
            pc.if_else(in_range, flat_ids, None)
        )
        if tokens.null_count:
            raise ValueError(
                f"the vocabulary has no id {flat_ids.filter(tokens.is_null())[0]}"
            )
        data = utf8_bytes(tokens)
        return _to_binary_array(
            data.values, data.offsets[RaggedArray.from_arrow(ids).offsets]
        )

    def last_tokens(self, data: bytes, table: list[int]) -> Iterator[int]:
        """Yield the last token of each prefix of ``data`` missing from ``table``. Append each to it before resuming."""
        get_rank = self.ranks.get
        get_max_token_len = self._longest_ending.get
        get_cached_pair = self._pairs.get
        vocab_size = len(self.tokens)
        for end in range(len(table) + 1, len(data) + 1):
            min_start = (
                end - get_max_token_len(data[end - 3 : end], 2) if end > 2 else 0
            )
            for start in range(min_start if min_start > 0 else 0, end):
                token = get_rank(data[start:end])
                if token is None:
                    continue
                # Exactly one candidate is valid, so the last (single-byte) one needs no check.
                if start == end - 1:
                    break
                if start == 0:
                    valid = bool(self._history(token))
                elif (
                    valid := get_cached_pair(table[start - 1] * vocab_size + token)
                ) is None:
                    valid = self._may_follow(table[start - 1], token)
                if valid:
                    break
            yield token

    def trace(self, table: list[int]) -> list[int]:
        """Backtrack through a table of last tokens and return the encoding of its longest prefix."""
        ids, end, tokens = [], len(table), self.tokens
        while end:
            ids.append(table[end - 1])
            end -= len(tokens[ids[-1]])
        return ids[::-1]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in sorted order, reusing table entries for the prefix shared with the previous piece."""
        order = pc.sort_indices(pieces)
        sorted_pieces = pieces.take(order)
        ids, sizes, table = [], [], []
        for piece, lcp in zip(
            sorted_pieces.to_numpy(zero_copy_only=False),
            _common_prefix_lengths(sorted_pieces),
        ):
            del table[lcp:]
            # A piece in the vocabulary is emitted as a single token, even if no merge sequence produces it.
            if piece in self.ranks:
                piece_ids = [self.ranks[piece]]
            else:
                for token in self.last_tokens(piece, table):
                    table.append(token)
                piece_ids = self.trace(table)
            ids += piece_ids
            sizes.append(len(piece_ids))
        encoded = RaggedArray.from_sizes(
            np.array(ids, np.int32), np.array(sizes, np.int64)
        )
        return encoded.to_arrow().take(pc.sort_indices(order))

    def _history(self, token: int) -> list[tuple[int, bytes, bytes]]:
        """Return a token's merge history: the rank of each merge, with the first and last part before that merge.

        The final entry is the whole token, with rank ``_NO_MERGE_RANK``. Empty if merging cannot produce the token.
        """
        if token not in self._histories:
            parts = [bytes([byte]) for byte in self.tokens[token]]
            merges = []
            while True:
                pair_ranks = [
                    self.ranks.get(left + right, _NO_MERGE_RANK)
                    for left, right in zip(parts, parts[1:])
                ]
                merges.append(
                    (
                        min_rank := min(pair_ranks, default=_NO_MERGE_RANK),
                        parts[0],
                        parts[-1],
                    )
                )
                if min_rank == _NO_MERGE_RANK:
                    break
                merge_index = pair_ranks.index(min_rank)
                parts[merge_index : merge_index + 2] = [self.tokens[min_rank]]
            self._histories[token] = merges if len(parts) == 1 else []
        return self._histories[token]

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether two tokens form a valid pair, meaning no merge across their boundary ever takes priority."""
        left_merges = self._history(left)
        right_merges = self._history(right)
        i = 0
        j = 0
        valid = bool(right_merges)
        while valid:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                left_merges[i],
                right_merges[j],
            )
            boundary_rank = self.ranks.get(left_suffix + right_prefix, _NO_MERGE_RANK)
            # Ties in rank go to the leftmost merge.
            valid = boundary_rank >= left_rank or boundary_rank > right_rank
            if left_rank > right_rank:
                j += 1
            elif left_rank < _NO_MERGE_RANK:
                i += 1
            else:
                break
        if len(self._pairs) >= _PAIR_CACHE_SIZE:
            self._pairs.clear()
        self._pairs[left * len(self.tokens) + right] = valid
        return valid


@dataclass
class PrefixTable:
    """The exact encoding of one piece, updated incrementally on appends and edits."""

    codec: BytePairCodec
    data: bytes = field(default=b"", init=False)
    last: list[int] = field(default_factory=list, init=False)

    def ids(self) -> list[int]:
        token_id = self.codec.ranks.get(self.data) if self.data else None
        return self.codec.trace(self.last) if token_id is None else [token_id]

    def append(self, suffix: bytes) -> int:
        return self.replace(len(self.data), len(self.data), suffix)

    def replace(self, start: int, end: int, replacement: bytes) -> int:
        """Replace ``data[start:end]`` with ``replacement`` and return the number of prefixes recomputed.

        An entry depends only on the preceding ``codec.longest`` bytes and entries. Once that many consecutive
        entries after the edit are unchanged, all later ones can be reused.
        """
        old_tail, num_unchanged = self.last[end:], 0
        self.data = self.data[:start] + replacement + self.data[end:]
        del self.last[start:]
        for tail_index, token in enumerate(
            self.codec.last_tokens(self.data, self.last), -len(replacement)
        ):
            self.last.append(token)
            num_unchanged = (
                num_unchanged + 1
                if tail_index >= 0 and token == old_tail[tail_index]
                else 0
            )
            if num_unchanged == self.codec.longest:
                break
        num_recomputed = len(self.last) - start
        self.last += old_tail[num_recomputed - len(replacement) :]
        return num_recomputed


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add or replace a ``token_ids`` column with each text's full encoding. Null and empty texts give empty arrays."""
    return docs.withColumn(
        "token_ids", text_udf(codec.encode, "array<int>", **BATCH_LIMITS)(text_col)
    )


def decode_ids(
    docs: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace a ``decoded`` column with the token ids decoded to bytes. Null gives empty bytes."""

    def decode(batch: pa.Array) -> pa.Array:
        return codec.decode(batch)

    return docs.withColumn("decoded", F.arrow_udf(decode, "binary")(ids_col))


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists in each group delimited by ``group_offsets``, whose last entry is ``len(lists)``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _split_phrases(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space followed by non-whitespace. Return the phrases and each text's offset into them.

    ``SPLIT_PATTERN`` always splits at these positions too, so it only needs to run on the distinct phrases.
    """
    data = utf8_bytes(texts)
    is_boundary = np.zeros(len(data.values) + 1, bool)
    is_boundary[:-2] = (data.values[:-1] == SPACE) & ~_MAY_START_WHITE_SPACE[
        data.values[1:]
    ]
    is_boundary[data.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _to_binary_array(
        data.values, boundaries
    ).dictionary_encode(), np.searchsorted(boundaries, data.offsets)


@cache
def _unsupported_chars_pattern() -> str:
    """Return a pattern for characters that the ``regex`` package treats as letters or numbers but tiktoken does not."""
    # Import lazily so that executors do not need tiktoken installed.
    import tiktoken

    alphanumeric = r"[\p{L}\p{N}]"
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    matched = "".join(regex.findall(f"{alphanumeric}+", all_chars))
    enc = tiktoken.Encoding(
        "sieve", pat_str=alphanumeric, mergeable_ranks=single_bytes, special_tokens={}
    )
    codepoints = np.array(
        sorted(
            map(
                ord,
                {_PLACEHOLDER_SYMBOL, *matched}
                - set(enc.decode(enc.encode_ordinary(matched))),
            )
        )
    )
    runs = np.split(codepoints, np.flatnonzero(np.diff(codepoints) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


def _pretokenize(
    phrases: pa.Array, unsupported_pattern: str
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split phrases with ``SPLIT_PATTERN``. Return the pieces and each phrase's offset into them.

    Characters that match ``unsupported_pattern`` are treated as symbols when splitting.
    """
    pattern = regex.compile(SPLIT_PATTERN)
    texts = phrases.cast(pa.string())
    pieces = []
    offsets = [0]
    mask = regex.compile(unsupported_pattern).sub
    needs_mask = (
        pc.match_substring_regex(texts, unsupported_pattern)
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    for phrase, should_mask in zip(texts.to_numpy(zero_copy_only=False), needs_mask):
        if should_mask:
            pieces += [
                phrase[match.start() : match.end()]
                for match in pattern.finditer(mask(_PLACEHOLDER_SYMBOL, phrase))
            ]
        else:
            pieces += pattern.findall(phrase)
        offsets.append(len(pieces))
    return pa.array(pieces, pa.string()).dictionary_encode(), np.array(offsets)


def _common_prefix_lengths(pieces: pa.Array) -> list[int]:
    """Return the byte length of each piece's longest common prefix (LCP) with the previous piece."""
    data = utf8_bytes(pieces)
    if len(data) < 2:
        return [0] * len(data)
    sizes = np.minimum(data.sizes[1:], data.sizes[:-1])
    curr = RaggedArray.ranges(data.offsets[1:-1], sizes)
    prev = RaggedArray.ranges(data.offsets[:-2], sizes)
    mismatches = np.append(
        np.flatnonzero(data.values[curr.values] != data.values[prev.values]),
        len(curr.values),
    )
    first_mismatch = (
        mismatches[np.searchsorted(mismatches, curr.offsets[:-1])] - curr.offsets[:-1]
    )
    return [0, *np.minimum(first_mismatch, sizes).tolist()]
