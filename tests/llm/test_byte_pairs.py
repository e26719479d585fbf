import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaystar.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    PrefixTable,
    decode_ids,
    encode_texts,
)
from quaystar.llm.queries import VOCABULARY, token_digests
from tests.compare import sorted_rows_of
from tests.datasets import read_columns
from tests.llm import corpus

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0   　'sa1é舟🚢!«…",
    "'ll",
    "'RE",
    " the",
    "  ",
    "́",
    "<|endoftext|>",
]


def tiktoken_for(codec: BytePairCodec, pattern: str = SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=codec.ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.load(VOCABULARY)


@pytest.fixture(scope="module")
def expected_ids(codec):
    return tiktoken_for(codec)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS)
            | st.characters(exclude_categories=["Cs"])
        ).map("".join)
    )
)
def test_token_ids_match_tiktoken(codec, expected_ids, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_pretokenization_matches_tiktoken_for_every_character(codec, expected_ids):
    # A contraction is a separate pre-token after a letter or number, but not after a symbol.
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [
        " ".join(f"{chr(cp)}'s" for cp in code_points[i : i + 64])
        for i in range(0, len(code_points), 64)
    ]
    actual = codec.encode(pa.array(texts)).to_pylist()
    assert [
        text[0] for text, ids in zip(texts, actual) if ids != expected_ids(text)
    ] == []


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 4), st.text("ab", max_size=25)),
        min_size=1,
        max_size=6,
    ),
)
def test_incremental_edits_match_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(
    tokens, edits
):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    codec = BytePairCodec({token: rank for rank, token in enumerate(vocabulary)})
    reference_encode, table, text = tiktoken_for(codec, ".+"), PrefixTable(codec), ""
    for position, num_removed, replacement in edits:
        start, end = min(position, len(text)), min(position + num_removed, len(text))
        table.replace(start, end, replacement.encode())
        text = text[:start] + replacement + text[end:]
        assert table.ids() == reference_encode(text)
    prefixes = [text[:end] for end in range(len(text) + 1)]
    assert codec.encode(pa.array(prefixes)).to_pylist() == list(
        map(reference_encode, prefixes)
    )


def test_appends_and_edits_recompute_only_nearby_positions(codec, expected_ids):
    table = PrefixTable(codec)
    table.append(corpus.random_text(random.Random(0), 2000).replace(" ", "").encode())
    assert table.append(b"harbour") == 7
    assert table.replace(3000, 3010, b"lighthouse") < 10 + 3 * codec.longest
    assert table.ids() == expected_ids(table.data.decode())


def test_rejects_unknown_ids_and_incomplete_vocabularies(codec):
    for unknown_id in (-1, len(codec.tokens), None):
        with pytest.raises(ValueError, match="no id"):
            codec.decode(pa.array([[5, unknown_id]]))
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec({b"a": 0})


def test_round_trip_preserves_edge_case_and_duplicate_rows(spark, codec, expected_ids):
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        " " * 5000,
        corpus.random_text(random.Random(1), 100_000),
    ]
    docs_df = corpus.documents(spark, [(None, text) for text in texts]).withColumn(
        "token_ids", F.lit("mine")
    )
    result_df = decode_ids(encode_texts(docs_df, codec), codec)
    assert result_df.columns == [*docs_df.columns, "decoded"]
    expected = [(expected_ids(text or ""), (text or "").encode()) for text in texts]
    assert result_df.select("token_ids", "decoded").collect() == expected
    assert encode_texts(docs_df.limit(0), codec).collect() == []


def test_token_digests_hashes_ids_and_decoded_bytes(spark, sample, expected_ids):
    def compute_digests(doc_id: int, text: str) -> tuple:
        id_bytes = b"".join(
            token_id.to_bytes(4, "little") for token_id in expected_ids(text)
        )
        return (
            doc_id,
            len(id_bytes) // 4,
            hashlib.sha256(id_bytes).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = sorted(
        compute_digests(*row)
        for row in read_columns(sample, "documents", "doc_id", "text")
    )
    assert sorted_rows_of(token_digests(spark, sample)) == expected
