import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from quaystar.llm.packing import (
    SEQUENCE_COSTS,
    best_fit,
    build_sequences,
    pack_documents,
)
from quaystar.llm.queries import packed_documents
from tests.compare import sorted_rows_of
from tests.datasets import read_columns
from tests.llm import corpus

# The middle sequence length has the lowest cost per token.
COST_BY_LENGTH = {8: 10.0, 16: 17.0, 32: 40.0}


def pieces_by_sequence(pieces, allowed_lengths) -> list[list]:
    """Group pieces by sequence, asserting that they are contiguous from offset 0 and use the shortest length that fits."""
    sequences = defaultdict(list)
    for piece in sorted(
        (piece for piece in pieces if piece.piece_length),
        key=lambda piece: piece.sequence_offset,
    ):
        assert piece.sequence_offset == sum(
            previous.piece_length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        used_tokens = sum(piece.piece_length for piece in sequence)
        min_length = min(length for length in allowed_lengths if length >= used_tokens)
        assert {(piece.sequence_used, piece.sequence_length) for piece in sequence} == {
            (used_tokens, min_length)
        }
    return list(sequences.values())


def test_best_fit_matches_hand_computed_packing():
    # 20 needs the largest bin and 12 fills it. 11 and 7 each open a bin with the lowest cost per token; 5 goes in the fuller one.
    assert best_fit([20, 12, 11, 7, 5], COST_BY_LENGTH) == [
        (0, 0, 32, 32),
        (0, 20, 32, 32),
        (1, 0, 16, 16),
        (2, 0, 8, 7),
        (1, 11, 16, 16),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32)))
def test_best_fit_matches_brute_force(sizes):
    remaining_capacities, expected = [], []
    for size in sizes:
        if not any(capacity >= size for capacity in remaining_capacities):
            remaining_capacities.append(16 if size <= 16 else 32)
        expected.append(
            remaining_capacities.index(
                min(capacity for capacity in remaining_capacities if capacity >= size)
            )
        )
        remaining_capacities[expected[-1]] -= size
    assert [bin_index for bin_index, *_ in best_fit(sizes, COST_BY_LENGTH)] == expected


def test_packs_every_token_once_for_edge_case_and_duplicate_rows_with_any_partitioning(
    spark, spread_out
):
    rng = random.Random(0)
    rows = (
        [(key, rng.randint(1, 40)) for key in range(300)]
        + [(7, 9)] * 150
        + [(None, 5), (None, 70), (-4, 32), (-5, 3201)]
    )
    docs = spark.createDataFrame(
        [*rows, (-1, None), (-2, 0), (-3, -6)], "doc_id bigint, n_tokens int"
    )
    packed_df = pack_documents(
        corpus.with_conflicting_columns(docs), costs=COST_BY_LENGTH, lot_pieces=100
    )
    pieces = packed_df.collect()
    expected = [
        (key, start, min(size - start, 32))
        for key, size in rows
        for start in range(0, size, 32)
    ]
    assigned_pieces = [
        piece
        for sequence in pieces_by_sequence(pieces, COST_BY_LENGTH)
        for piece in sequence
    ]
    assert Counter(
        (piece.doc_id, piece.piece_start, piece.piece_length)
        for piece in assigned_pieces
    ) == Counter(expected)
    assert sorted(piece.doc_id for piece in pieces if piece.sequence_id is None) == [
        -3,
        -2,
        -1,
    ]
    assert sorted_rows_of(
        pack_documents(docs.repartition(3), costs=COST_BY_LENGTH, lot_pieces=100)
    ) == sorted_rows_of(packed_df)
    assert pack_documents(docs.limit(0)).collect() == []


def test_built_sequences_contain_document_tokens_and_padding(spark):
    docs = spark.range(1, 45).selectExpr(
        "id AS doc_id",
        "id AS n_tokens",
        "sequence(id * 100 + 1, id * 101) AS token_ids",
    )
    pieces = pack_documents(docs, costs=COST_BY_LENGTH)
    sequences = build_sequences(pieces, docs).collect()
    tokens = sorted(
        token for sequence in sequences for token in sequence.token_ids if token
    )
    assert tokens == [
        token for (ids,) in docs.select("token_ids").collect() for token in ids
    ]
    for sequence in sequences:
        assert len(sequence.token_ids) in COST_BY_LENGTH
        assert [
            sequence.token_ids[start] // 100 for start in sequence.starts
        ] == sequence["keys"]
    with pytest.raises(SparkRuntimeException, match="unique"):
        build_sequences(pieces, docs.union(docs)).collect()


def test_query_packs_all_tokens_with_under_one_percent_padding(spark, sample):
    sequences = pieces_by_sequence(
        packed_documents(spark, sample).collect(), SEQUENCE_COSTS
    )
    total_tokens = sum(
        len(text.split()) + 1 for (text,) in read_columns(sample, "documents", "text")
    )
    assert sum(first.sequence_used for first, *_ in sequences) == total_tokens
    assert sum(first.sequence_length for first, *_ in sequences) < 1.01 * total_tokens
