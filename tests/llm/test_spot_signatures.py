import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaystar.llm.spot_signatures import (
    SpotSigs,
    fingerprint_documents,
    length_partition,
    fingerprint_similarity,
    find_spot_duplicates,
)
from tests.compare import sorted_rows_of
from tests.llm import corpus


def signatures(text: str | None, spots: SpotSigs = SpotSigs()) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").replace("İ", "i").lower())

    def extract_chains(anchors, skip_words) -> set:
        chains, lookahead = set(), []
        for word in reversed(words):
            if word in anchors and len(lookahead) >= spots.distance:
                chains.add((word, *lookahead[spots.distance - 1 :: spots.distance]))
            if word not in skip_words:
                lookahead = [word, *lookahead][: spots.distance * spots.chain]
        return chains

    window_size = spots.distance * spots.chain + 1
    unanchored = {
        tuple(words[start : start + window_size : spots.distance])
        for start in range(len(words))
    }
    anchored = extract_chains(spots.anchors, {*spots.anchors, *spots.stop_words})
    return anchored if len(anchored) >= max(5, len(set(words)) / 25) else unanchored


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from("The a of and fox, dog runs!".split()), max_size=20
        ).map(" ".join),
        min_size=2,
    ),
    st.builds(SpotSigs, distance=st.integers(1, 3), chain=st.integers(1, 3)),
)
def test_signature_hashing_preserves_intersection_sizes(texts, spots):
    hashed = [set(row.tolist()) for row in spots.signature_sets(pa.array(texts))]
    unhashed = [signatures(text, spots) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in unhashed] for b in unhashed
    ]


def test_navigation_boilerplate_does_not_change_article_fingerprint(spark):
    article = f"The {corpus.random_text(random.Random(1), 300)} final words."
    page = f"Home | News | Sport | Weather\n{article}\nContact | Imprint | Privacy"
    docs = corpus.documents(
        spark, list(enumerate([article, page, article[:900], None, "", "?"]))
    )
    result = fingerprint_documents(docs.withColumn("fingerprint", F.lit(0)))
    article_fp, page_fp, truncated_fp, *empty_fps = [
        row.fingerprint for row in result.collect()
    ]
    assert (
        article_fp == page_fp != truncated_fp
        and empty_fps == ["", "", ""]
        and result.columns == [*docs.columns, "fingerprint"]
    )


@pytest.mark.parametrize("floor", [0.0, 0.5])
def test_fingerprint_similarity_matches_jaccard_and_is_zero_below_floor(spark, floor):
    texts = [text for _, text in corpus.near_copies(seed=2)]
    spots = SpotSigs()
    pairs = spark.createDataFrame(list(zip(texts, texts[1:])), "a string, b string")
    similarity_col = fingerprint_similarity(
        spots.fingerprint("a"), spots.fingerprint("b"), floor
    )
    result = pairs.select(
        similarity_col, spots.compare("a", floor, other="b")["near_other"]
    ).collect()
    signature_sets = list(map(signatures, texts))
    jaccard_scores = [
        len(a & b) / len(a | b) if a | b else 1.0
        for a, b in zip(signature_sets, signature_sets[1:])
    ]
    assert result == [
        (score, score) if score >= floor else (0.0, 0.0) for score in jaccard_scores
    ]


@pytest.mark.parametrize("similarity", [0.5, 0.8, 1.0])
def test_candidate_sets_are_in_same_or_adjacent_length_partitions(spark, similarity):
    min_size = F.col("id")
    max_size = F.floor(F.col("id") / similarity + 1e-9)
    partition_gap = length_partition(max_size, similarity) - length_partition(
        min_size, similarity
    )
    assert spark.range(1, 100_000).where(partition_gap > 1).isEmpty()


def test_duplicates_match_brute_force(spark):
    rows = corpus.near_copies(seed=3)
    expected = corpus.brute_force_components(
        {key: signatures(text) for key, text in rows}, corpus.jaccard_at_least("0.8")
    )
    assert (
        corpus.collect_components(
            find_spot_duplicates(corpus.documents(spark, rows), block_tokens=5000)
        )
        == expected
    )


def test_matches_duplicate_rows_and_rows_with_null_keys(spark):
    result = find_spot_duplicates(
        corpus.documents(
            spark, [(1, "the red fox"), (1, "the red fox"), (None, "The red fox!")]
        )
    )
    assert sorted_rows_of(result) == [
        (1, 3, 1, 2, True),
        (1, 3, 1, 2, True),
        (None, 3, 1, 2, False),
    ]


@pytest.mark.parametrize(("items", "lines"), [(6, 1), (800, 1), (800, 3)])
def test_different_listings_do_not_match_on_shared_boilerplate(spark, items, lines):
    boilerplate = [
        "The prices are final.",
        "The shop is closed on a holiday.",
        "A parcel is sent the next day.",
    ][:lines]
    listings = [
        " | ".join([*(f"{kind}{item}" for item in range(items)), *boilerplate * 20])
        for kind in ("net", "oar", "sail")
    ]
    result = find_spot_duplicates(
        corpus.documents(spark, list(enumerate([*listings, f"Sale {listings[0]}"])))
    )
    assert corpus.collect_components(result) == {
        0: (1, 0, True),
        1: (0, 1, True),
        2: (0, 2, True),
        3: (1, 0, False),
    }


def test_empty_input_returns_no_rows(spark):
    docs = corpus.documents(spark, [])
    assert (
        find_spot_duplicates(docs).collect()
        == fingerprint_documents(docs).collect()
        == []
    )
