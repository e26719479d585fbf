"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

Articles and auxiliary verbs are spread evenly through prose and are rare in menus, banners and link lists. A signature
is one such anchor plus a chain of the content words that follow it, so a text's signature set captures its prose and
ignores the surrounding boilerplate. Sets are partitioned by size, since only sets of similar size can be similar, and
are compared by Jaccard similarity. Length filtering and prefix filtering prune pairs that cannot match.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.llm.arrays import RaggedArray, mix64, to_struct_array, text_udf
from quaystar.llm.set_join import (
    BLOCK_TOKENS,
    JaccardThreshold,
    select_component_columns,
    link_similar_sets,
)
from quaystar.llm.words import HASH_MULTIPLIER, TokenizedTexts, utf8_bytes

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = tuple("""
    a an the is are was were be been has have had
    der die das den dem ein eine ist sind war hat
    le la les un une est sont
    el los las una es son
    """.split())
# The most common conjunctions, prepositions and pronouns in those languages. Chains skip these and the anchors.
STOP_WORDS = tuple("""
    and or but not of to in on at by for from with as it this that
    und oder nicht von zu im auf mit für des sich
    et ou pas de du à en dans sur par pour avec que qui
    y o no del al por para con se su
    """.split())
# Prose has about one signature per ten words. Above this many words per signature, they do not represent the text.
SPARSE_WORDS = 25
# Fewer signatures than this may all come from one line of boilerplate, however short the text is.
FEW_SIGNATURES = 5
# A signature is six bytes, which encode to eight base64 characters in a fingerprint.
_BYTES, _CHARACTERS = 6, 8


@dataclass(frozen=True)
class SpotSigs:
    """Extracts spot signatures: an anchor followed by every ``distance``-th content word, up to ``chain`` of them.

    Words are lowercased runs of letters and digits. If a text has fewer than ``FEW_SIGNATURES`` distinct signatures,
    or more than ``SPARSE_WORDS`` distinct words per signature, extraction falls back to treating every word as both
    anchor and content. Lists and unsupported languages are therefore fingerprinted in full, even next to a line of
    prose. A text that is null or has no words gets an empty fingerprint.
    """

    anchors: Sequence[str] = ANCHORS
    stop_words: Sequence[str] = STOP_WORDS
    distance: int = 1
    chain: int = 2

    def __post_init__(self) -> None:
        if self.distance < 1 or self.chain < 1:
            raise ValueError("the distance and the length of a chain must be positive")

    def signature_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct signature hashes in ascending order."""
        words = TokenizedTexts.of_letters(texts).hashes()
        row_ids = words.owners
        is_anchor = _is_in_words(words.values, self.anchors)
        is_content = ~is_anchor & ~_is_in_words(words.values, self.stop_words)
        is_spot = self._spots(words, row_ids, is_anchor, is_content)
        anchored = self._chains(words, row_ids, is_spot, is_content)
        # Repetition adds no signatures, so the sparsity check counts only distinct words.
        long_rows = np.flatnonzero(words.sizes > SPARSE_WORDS * anchored.sizes)
        use_fallback = anchored.sizes < FEW_SIGNATURES
        use_fallback[long_rows] |= (
            words.take(long_rows).distinct().sizes
            > SPARSE_WORDS * anchored.sizes[long_rows]
        )
        fallback_words = words.take(np.flatnonzero(use_fallback))
        all_words_mask = np.ones(len(fallback_words.values), bool)
        fallback = self._chains(
            fallback_words, fallback_words.owners, all_words_mask, all_words_mask
        )
        combined = RaggedArray.from_sizes(
            np.append(anchored.values, fallback.values),
            np.append(anchored.sizes, fallback.sizes),
        )
        return combined.take(
            np.where(
                use_fallback,
                len(words) + np.cumsum(use_fallback) - 1,
                np.arange(len(words)),
            )
        )

    def _chains(
        self,
        words: RaggedArray,
        row_ids: np.ndarray,
        is_spot: np.ndarray,
        is_content: np.ndarray,
    ) -> RaggedArray:
        """Hash each spot with the content words that follow it, and return the distinct hashes per text."""
        content = words.where(is_content)
        spots = words.where(is_spot)
        starts = np.cumsum(is_content)[is_spot]
        ends = content.offsets[row_ids[is_spot] + 1]
        hashes = spots.values
        for step in range(1, self.chain + 1):
            positions = starts + step * self.distance - 1
            hashes = hashes * HASH_MULTIPLIER + content.values[
                np.minimum(positions, ends - 1)
            ] * (positions < ends)
        return spots.with_values(
            (mix64(hashes) >> np.uint64(64 - 8 * _BYTES)).view(np.int64)
        ).distinct()

    def _spots(
        self,
        words: RaggedArray,
        row_ids: np.ndarray,
        is_anchor: np.ndarray,
        is_content: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the anchors followed by at least ``distance`` content words in the same text."""
        return is_anchor & (
            np.cumsum(is_content) + self.distance
            <= words.where(is_content).offsets[row_ids + 1]
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Encode all of a text's signatures as one base64 string. Equal texts have equal fingerprints."""
        return text_udf(
            lambda texts: _to_fingerprints(self.signature_sets(texts)), "string"
        )(text)

    def compare(
        self, text: Column | str, min_similarity: float = 0.0, **others: Column | str
    ) -> Column:
        """Fingerprint several text columns in one pass and compare ``text`` with each of ``others``.

        Returns a struct of ``fingerprint`` and ``n_signatures``, followed by ``NAME_fingerprint`` and ``near_NAME``
        (the :func:`fingerprint_similarity` to ``text``) for each name in ``others``.
        """
        names = list(others)

        def compare_batch(texts: pa.Array, *other_texts: pa.Array) -> pa.StructArray:
            signatures = self.signature_sets(texts)
            fields = {
                "fingerprint": _to_fingerprints(signatures),
                "n_signatures": signatures.sizes,
            }
            for name, other in zip(names, map(self.signature_sets, other_texts)):
                fields |= {
                    f"{name}_fingerprint": _to_fingerprints(other),
                    f"near_{name}": _jaccard(signatures, other, min_similarity),
                }
            return to_struct_array(**fields)

        others_schema = "".join(
            f", {name}_fingerprint string, near_{name} double" for name in names
        )
        return text_udf(
            compare_batch, f"fingerprint string, n_signatures bigint{others_schema}"
        )(text, *others.values())


def fingerprint_documents(
    docs: DataFrame, spot_sigs: SpotSigs = SpotSigs(), text: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column, replacing any existing column of that name."""
    return docs.withColumn("fingerprint", spot_sigs.fingerprint(text))


def fingerprint_similarity(
    left: Column | str, right: Column | str, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``min_similarity``.

    Nulls are treated as empty, and two empty fingerprints have a similarity of 1.
    """

    def compare_batch(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(
            _jaccard(_from_fingerprints(a), _from_fingerprints(b), min_similarity)
        )

    return text_udf(compare_batch, "double")(left, right)


def length_partition(size: Column, similarity: float) -> Column:
    """Bucket set sizes so that any two sets meeting ``similarity`` fall in the same or adjacent partitions."""
    return F.floor(
        F.log(F.greatest(size, F.lit(1))) / (1e-6 - math.log(similarity))
    ).cast("int")


def find_spot_duplicates(
    docs: DataFrame,
    spot_sigs: SpotSigs = SpotSigs(),
    key: str = "doc_id",
    text: str = "text",
    similarity: float = 0.8,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Link all documents whose signature sets have a Jaccard similarity of at least ``similarity``.

    Returns one row per input row with ``key``, ``n_signatures``, ``n_links`` (number of directly linked rows),
    ``component_id`` (the lowest key in the row's connected component) and ``kept`` (whether the row has that key).
    Other columns are ignored. Empty fingerprints never match. Duplicate rows link to each other, and rows with a null
    key are linked like any other row.
    """
    threshold = JaccardThreshold.of(similarity)
    partition = length_partition(F.col("size"), similarity)
    partitions = F.array(partition, partition + 1)
    match = partial(_match_tile, threshold=threshold)
    linked = link_similar_sets(
        docs,
        key,
        text,
        spot_sigs.signature_sets,
        threshold,
        match,
        partitions,
        block_tokens,
    )
    return select_component_columns(linked, key, "n_signatures")


def _is_in_words(hashes: np.ndarray, words: Sequence[str]) -> np.ndarray:
    word_hashes = (
        TokenizedTexts.of_letters(pa.array(words, pa.string())).hashes().values
    )
    return np.asarray(pc.is_in(hashes, pa.array(word_hashes)))


def _to_fingerprints(sets: RaggedArray) -> pa.Array:
    packed = sets.values.astype(">i8").view(np.uint8).reshape(-1, 8)[:, 8 - _BYTES :]
    offsets = (sets.offsets * _CHARACTERS).astype(np.int32)
    encoded = base64.b64encode(packed.tobytes())
    return pa.StringArray.from_buffers(
        len(sets), pa.py_buffer(offsets), pa.py_buffer(encoded)
    )


def _from_fingerprints(fingerprints: pa.Array) -> RaggedArray:
    encoded = utf8_bytes(fingerprints)
    packed = np.frombuffer(
        base64.b64decode(encoded.values.tobytes(), validate=True), np.uint8
    ).reshape(-1, _BYTES)
    values = np.pad(packed, ((0, 0), (8 - _BYTES, 0))).ravel().view(">i8")
    return RaggedArray(values.astype(np.int64), encoded.offsets // _CHARACTERS)


def _jaccard(
    left: RaggedArray, right: RaggedArray, min_similarity: float
) -> np.ndarray:
    """Compute row-wise Jaccard similarity, skipping pairs whose sizes alone put them below ``min_similarity``."""
    shorter = np.minimum(left.sizes, right.sizes)
    longer = np.maximum(left.sizes, right.sizes)
    rows = np.flatnonzero(shorter >= min_similarity * longer - 1e-9)
    # With the row index packed into its high bits, a signature occurs twice if and only if it is in both sets.
    tagged = [
        sets.values | (sets.owners << 8 * _BYTES)
        for sets in (left.take(rows), right.take(rows))
    ]
    merged = np.sort(np.concatenate(tagged), kind="stable")
    overlap = np.zeros(len(left), np.int64)
    overlap[rows] = np.bincount(
        merged[1:][merged[1:] == merged[:-1]] >> 8 * _BYTES, minlength=len(rows)
    )
    similarity = np.where(
        longer > 0, overlap / np.maximum(shorter + longer - overlap, 1), 1.0
    )
    return np.where(similarity >= min_similarity, similarity, 0.0)


def _match_tile(
    tile: pa.Table, first_block: int, threshold: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Probe an inverted index with each set's rarest signatures, then verify candidates that pass the length filter."""
    signatures = RaggedArray.from_arrow(tile["tokens"])
    _, token_ids, counts = np.unique(
        signatures.values, return_inverse=True, return_counts=True
    )
    sets = signatures.with_values(token_ids)
    sizes = signatures.sizes
    inverted_index = RaggedArray.from_sizes(
        sets.owners[np.argsort(token_ids, kind="stable")], counts
    )
    in_probe = np.zeros(len(counts), np.int64)
    matches = []
    for row, probe in zip(range(first_block), sets):
        prefix = probe[np.argsort(counts[probe])[: threshold.slack(len(probe)) + 1]]
        candidates = np.flatnonzero(np.bincount(inverted_index.take(prefix).values))
        candidates = candidates[
            candidates >= (first_block if first_block < len(sets) else row + 1)
        ]
        candidates = candidates[
            threshold.reached(
                np.minimum(sizes[candidates], len(probe)),
                sizes[candidates] + len(probe),
            )
        ]
        in_probe[probe] = 1
        candidate_sets = sets.take(candidates)
        overlap = candidate_sets.with_values(in_probe[candidate_sets.values]).sums()
        in_probe[probe] = 0
        matches.append(
            candidates[threshold.reached(overlap, sizes[candidates] + len(probe))]
        )
    return np.repeat(
        np.arange(first_block), [len(row_matches) for row_matches in matches]
    ), np.concatenate(matches)
