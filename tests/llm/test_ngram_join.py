import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaystar.llm import ngram_join as trees
from quaystar.llm import set_join, spot_signatures
from quaystar.llm.arrays import RaggedArray
from quaystar.llm.ngram_join import drop_near_duplicates, ngram_join, shingle_sets
from quaystar.llm.queries import SHINGLE_DUPLICATES_SQL, shingle_duplicates
from quaystar.llm.set_join import JaccardThreshold
from tests.compare import assert_matches_sql, sorted_rows_of
from tests.llm import corpus


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé \t\x0b\x1c\xa0", max_size=30), min_size=2, max_size=4
    ),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(row.tolist()) for row in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    unhashed = [corpus.shingles(text, width) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in unhashed] for b in unhashed
    ]


@pytest.mark.parametrize(
    "match",
    [trees._match_tile, spot_signatures._match_tile],
    ids=["trees", "inverted_index"],
)
@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40), st.data()
)
def test_match_tile_returns_exactly_the_similar_pairs(match, sets, data):
    first_block_size = data.draw(st.integers(1, len(sets)))
    similarity = data.draw(st.sampled_from(["0.5", "0.8", "1"]))
    a, b = match(
        pa.table({"tokens": list(map(sorted, sets))}),
        first_block_size,
        JaccardThreshold.of(float(similarity)),
    )
    pairs = [
        (i, j)
        for i in range(first_block_size)
        for j in range(first_block_size % len(sets) or i + 1, len(sets))
    ]
    expected = [
        (i, j)
        for i, j in pairs
        if corpus.jaccard_at_least(similarity)(sets[i], sets[j])
    ]
    assert sorted(zip(np.minimum(a, b), np.maximum(a, b), strict=True)) == expected


def test_unrelated_branches_are_pruned_above_leaf_level():
    sets = RaggedArray.from_sizes(
        np.concatenate([np.arange(50) + 100 * (leaf // 16) for leaf in range(256)]),
        [50] * 256,
    )
    branches = (
        trees.SignatureTreeLevel(trees.signatures(sets), sets.sizes, sets.sizes)
        .parents()
        .parents()
    )
    a, b = trees.find_candidate_pairs(branches, branches, JaccardThreshold.of(0.8))
    assert sorted(a) == list(range(16)) and (a == b).all()


@pytest.mark.parametrize(
    "width, similarity, block_tokens",
    [(3, "0.9", 3000), (5, "0.8", 10**6), (1, "0.6", 8000)],
)
def test_join_matches_brute_force(spark, spread_out, width, similarity, block_tokens):
    rows = corpus.near_copies(seed=width)
    shingles_by_id = {key: corpus.shingles(text, width) for key, text in rows}
    docs = corpus.documents(spark, rows)
    result = ngram_join(
        docs, width=width, similarity=float(similarity), block_tokens=block_tokens
    )
    assert corpus.collect_components(result) == corpus.brute_force_components(
        shingles_by_id, corpus.jaccard_at_least(similarity)
    )
    assert dict(result.select("doc_id", "n_shingles").collect()) == {
        key: len(shingles) for key, shingles in shingles_by_id.items()
    }


def test_deduplication_matches_brute_force_when_clusters_span_many_blocks(spark):
    rows = corpus.near_copies(seed=11)
    shingles_by_id = {key: corpus.shingles(text, 5) for key, text in rows}
    components = corpus.brute_force_components(
        shingles_by_id, corpus.jaccard_at_least("0.8")
    )
    result = drop_near_duplicates(corpus.documents(spark, rows), block_tokens=1000)
    assert sorted_rows_of(result.select("doc_id")) == sorted(
        (key,) for key, (_, _, is_canonical) in components.items() if is_canonical
    )


def test_join_recovers_from_shuffle_file_loss(spark, losing_shuffle_files):
    rows = [
        (key, text)
        for key, text in corpus.near_copies(seed=7)
        if len(text or "") < 5000
    ]
    shingles_by_id = {key: corpus.shingles(text, 5) for key, text in rows}
    expected = corpus.brute_force_components(
        shingles_by_id, corpus.jaccard_at_least("0.8")
    )
    assert (
        corpus.collect_components(ngram_join(corpus.documents(spark, rows))) == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_numbered_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    rows = enumerate(
        [
            make_numbered_text("a", 102),
            make_numbered_text("a", 92),
            make_numbered_text("b", 102),
            make_numbered_text("b", 91),
        ]
    )
    result = ngram_join(corpus.documents(spark, list(rows)), width=3, similarity=0.9)
    assert sorted_rows_of(result.select("doc_id", "component_id")) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_templated_pages_are_compared_with_template_but_not_each_other(
    spark, monkeypatch
):
    captured_memberships = []
    original_compare = set_join.compare_in_tiles

    def compare_spy(memberships, *args):
        captured_memberships.append(memberships)
        return original_compare(memberships, *args)

    monkeypatch.setattr(set_join, "compare_in_tiles", compare_spy)
    template = " ".join(f"common{word}" for word in range(102))
    texts = [
        template,
        *[
            template + "".join(f" own{page}-{word}" for word in range(8))
            for page in range(200)
        ],
    ]
    result = ngram_join(
        corpus.documents(spark, list(enumerate(texts))),
        width=3,
        similarity=0.9,
        block_tokens=5000,
    )
    assert corpus.collect_components(result) == {0: (200, 0, True)} | dict.fromkeys(
        range(1, 201), (1, 0, False)
    )
    assert sorted_rows_of(captured_memberships[0].groupBy("resident").count()) == [
        (False, 200),
        (True, 1),
    ]


def test_low_threshold_matches_text_with_its_short_prefix(spark):
    texts = [
        " ".join(f"w{pair}-{word}" for word in range(num_words))
        for pair in range(60)
        for num_words in (100, 10)
    ]
    result = ngram_join(
        corpus.documents(spark, list(enumerate(texts))), width=1, similarity=0.1
    )
    assert sorted_rows_of(result.select("doc_id", "component_id")) == [
        (key, key - key % 2) for key in range(120)
    ]


def test_keeps_one_row_per_component_with_null_and_duplicate_keys(spark):
    rng = random.Random(0)
    first, second, third = (corpus.random_text(rng, 200) for _ in range(3))
    expected = [(1, first), (3, None), (4, None), (5, ""), (7, third), (None, second)]
    docs = corpus.documents(
        spark, [*expected, *expected, (2, f"{first} more"), (None, first)]
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns and result.first()[2:] == docs.first()[2:]
    assert sorted_rows_of(result.select("doc_id", "text")) == expected


def test_empty_input_returns_no_rows(spark):
    assert ngram_join(corpus.documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(
        shingle_duplicates(spark, sample), SHINGLE_DUPLICATES_SQL, sample
    )


def test_near_duplicate_cluster_has_exact_link_counts_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(11)

    def make_edited_words(num_edits: int) -> list[str]:
        edit_positions = rng.sample(range(150), num_edits)
        return [
            f"x{rng.getrandbits(48)}" if i in edit_positions else f"w{i}"
            for i in range(150)
        ]

    texts = [
        make_edited_words(num_edits) for num_edits in [1] * 500 + [2] * 6 + [3] * 4
    ]
    texts += texts[:3] + texts[-8:-6]
    comparisons = corpus.count_comparisons(spark, monkeypatch, set_join)
    docs = corpus.documents(
        spark, [(key, " ".join(words)) for key, words in enumerate(texts)]
    )
    result = ngram_join(docs, width=3, similarity=0.9, block_tokens=8_192)
    shingles_by_id = {
        key: set(zip(words, words[1:], words[2:])) for key, words in enumerate(texts)
    }
    assert corpus.collect_components(result) == corpus.brute_force_components(
        shingles_by_id, lambda a, b: len(a & b) >= 9 * len(a ^ b)
    )
    assert 0 < comparisons.value < 12 * len(texts)
