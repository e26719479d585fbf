"""An exact Jaccard self-join on word shingles, by dual traversal of signature trees.

A set's signature has a bit for each of its shingles. A tree node stores the bitwise OR of its descendants' signatures
and the range of their sizes, so the bits shared by two nodes give an upper bound on the overlap of any two sets below
them. Two trees are traversed together, and a pair of subtrees is pruned once that bound is too low. At the leaves
the bound equals the exact overlap.

A single tree over the whole corpus would have saturated signatures near its root. So ``set_join`` first partitions the
sets into tiles of bounded size without losing any links, and a separate tree is built for each block of a tile.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quaystar.llm.arrays import RaggedArray, mix64
from quaystar.llm.set_join import (
    BLOCK_TOKENS,
    JaccardThreshold,
    select_component_columns,
    deduplicate_documents,
    link_similar_sets,
)
from quaystar.llm.words import HASH_MULTIPLIER, TokenizedTexts

FANOUT = 4
# Number of 64-bit signature words compared per batch.
_BATCH_WORDS = 1 << 18


def ngram_join(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    similarity: float = 0.8,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``similarity``.

    Returns, for every row, ``key``, ``n_shingles``, ``n_links`` (number of directly linked rows), ``component_id`` (the
    minimum key in its connected component) and ``kept`` (whether that key is its own). Other columns are ignored.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased, and are never truncated. A text with fewer than
    ``width`` words is a single shingle; one that is null or has no words has no links. Duplicate rows link to each
    other. A row with a null key links like any other, and is kept only if all keys in its component are null.
    """
    linked = _link_documents(
        docs, key, text, width, similarity, block_tokens, count_links=True
    )
    return select_component_columns(linked, key, "n_shingles")


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    similarity: float = 0.8,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return the rows that :func:`ngram_join` keeps, with all their columns, deduplicated by key and text.

    Links are not counted, which avoids most comparisons within a large cluster of near duplicates.
    """
    return deduplicate_documents(
        docs,
        key,
        text,
        _link_documents(
            docs, key, text, width, similarity, block_tokens, count_links=False
        ),
    )


def _link_documents(
    docs: DataFrame,
    key: str,
    text: str,
    width: int,
    similarity: float,
    block_tokens: int,
    count_links: bool,
) -> DataFrame:
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    threshold = JaccardThreshold.of(similarity)
    tokenize = partial(shingle_sets, width=width)
    match = partial(_match_tile, threshold=threshold)
    return link_similar_sets(
        docs,
        key,
        text,
        tokenize,
        threshold,
        match,
        block_tokens=block_tokens,
        count_links=count_links,
    )


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingles as 57-bit hashes, with a 6-bit prefix that sorts longer (rarer) ones first."""
    words = TokenizedTexts.between_white_space(texts)
    hashes = words.hashes()
    # Padding after each text stops shingles from crossing into the next, and completes a short text's only shingle.
    padding = width - 1
    positions = np.arange(len(hashes.values)) + padding * hashes.owners
    count = len(positions) + padding * len(hashes)
    padded_hashes = np.zeros(count + padding, np.uint64)
    padded_lengths = np.zeros(count + padding, np.int32)
    padded_hashes[positions], padded_lengths[positions] = hashes.values, np.minimum(
        words.lengths, 63
    )
    shingle_hashes = padded_hashes[:count].copy()
    shingle_lengths = padded_lengths[:count].copy()
    for offset in range(1, width):
        shingle_hashes *= HASH_MULTIPLIER
        shingle_hashes += padded_hashes[offset : offset + count]
        shingle_lengths += padded_lengths[offset : offset + count]
    tokens = (mix64(shingle_hashes) >> np.uint64(7)).view(np.int64) | (
        np.maximum(63 - shingle_lengths, 0).astype(np.int64) << 57
    )
    shingle_counts = np.maximum(hashes.sizes - padding, np.minimum(hashes.sizes, 1))
    starts = RaggedArray.ranges(
        hashes.offsets[:-1] + padding * np.arange(len(hashes)), shingle_counts
    )
    return starts.with_values(tokens[starts.values]).distinct()


@dataclass(frozen=True)
class SignatureTreeLevel:
    """The nodes at one depth of a signature tree. The children of node ``i`` start at index ``FANOUT * i``."""

    signatures: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.smallest)

    def parents(self) -> SignatureTreeLevel:
        child_offsets = np.arange(0, len(self), FANOUT)
        return SignatureTreeLevel(
            np.bitwise_or.reduceat(self.signatures, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
        )


def find_candidate_pairs(
    left: SignatureTreeLevel, right: SignatureTreeLevel, threshold: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node pairs from two levels that may contain similar sets. A self-join returns each pair once."""
    if len(left) == len(right) == 1:
        a = b = np.zeros(1, np.int64)
    else:
        left_parents = left.parents()
        a, b = find_candidate_pairs(
            left_parents, left_parents if right is left else right.parents(), threshold
        )
        left_offsets, right_offsets = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
        a, b = (FANOUT * a[:, None] + left_offsets).ravel(), (
            FANOUT * b[:, None] + right_offsets
        ).ravel()
        is_valid = (a < len(left)) & (b < len(right)) & ((a <= b) | (right is not left))
        a, b = a[is_valid], b[is_valid]
    min_size_sums = left.smallest[a] + right.smallest[b]
    passes_size_filter = threshold.reached(
        np.minimum(left.largest[a], right.largest[b]), min_size_sums
    )
    a, b, min_size_sums = (
        a[passes_size_filter],
        b[passes_size_filter],
        min_size_sums[passes_size_filter],
    )
    overlap = np.zeros(len(a), np.int64)
    batch_size = 1 + _BATCH_WORDS // left.signatures.shape[1]
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(a), batch_size)
    ):
        overlap[batch] = np.bitwise_count(
            left.signatures[a[batch]] & right.signatures[b[batch]]
        ).sum(1)
    is_candidate = threshold.reached(overlap, min_size_sums)
    return a[is_candidate], b[is_candidate]


def signatures(sets: RaggedArray) -> np.ndarray:
    """Build a bitmap for each set, with one bit per token shared by two or more sets. Other tokens cannot overlap."""
    _, inverse, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    bits = sets.with_values((np.cumsum(is_shared) - 1)[inverse]).where(
        is_shared[inverse]
    )
    width = 1 + int(is_shared.sum()) // 64
    bitmaps = np.zeros(len(sets) * width, np.uint64)
    np.add.at(
        bitmaps,
        bits.owners * width + bits.values // 64,
        np.uint64(1) << (bits.values % 64).astype(np.uint64),
    )
    return bitmaps.reshape(len(sets), width)


def _match_tile(
    tile: pa.Table, first_block: int, threshold: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray]:
    sets = RaggedArray.from_arrow(tile["tokens"])
    bitmaps, sizes = signatures(sets), sets.sizes
    # Similar sets are close in size and tend to start with the same token, so this order puts them in the same subtree.
    order = np.lexsort(
        [sizes, sets.values[sets.offsets[:-1]], np.log2(sizes).astype(int)]
    )
    left_rows = order[order < first_block]
    right_rows = order[order >= first_block]
    left = SignatureTreeLevel(bitmaps[left_rows], sizes[left_rows], sizes[left_rows])
    if not len(right_rows):
        a, b = find_candidate_pairs(left, left, threshold)
        return left_rows[a[a != b]], left_rows[b[a != b]]
    a, b = find_candidate_pairs(
        left,
        SignatureTreeLevel(bitmaps[right_rows], sizes[right_rows], sizes[right_rows]),
        threshold,
    )
    return left_rows[a], right_rows[b]
