import re
import subprocess
import sys
from functools import partial

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from quaystar.llm import embeddings, language, ngram_join, quotations, toxicity
from quaystar.llm.arrays import RaggedArray, iter_slices
from quaystar.llm.frames import search_sorted, sample_per_class
from quaystar.llm.spot_signatures import SpotSigs
from quaystar.llm.words import TokenizedTexts
from tests.compare import sorted_rows_of


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.lists(st.integers(0, 5), max_size=6), max_size=6))
def test_ragged_array_operations_match_python_lists(rows):
    ragged, rows = RaggedArray.from_arrow(
        pa.array([[9], *rows], pa.list_(pa.int64()))[1:]
    ), [row or [] for row in rows]
    assert ragged.sums().tolist() == [sum(row) for row in rows]
    assert ragged.distinct().to_arrow().to_pylist() == [
        sorted(set(row)) for row in rows
    ]
    assert ragged.heads(np.full(len(rows), 2)).to_arrow().to_pylist() == [
        row[:2] for row in rows
    ]
    assert ragged.take(np.arange(len(rows))[::-1]).to_arrow().to_pylist() == rows[::-1]
    assert ragged.histograms(6).tolist() == [
        [row.count(value) for value in range(6)] for row in rows
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "A", "é", "\x00", " ", "\n", "abcdefgh", "hgfedcba"])
        ).map("".join)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [re.findall(r"[^ \n]+", text.replace("A", "a")) for text in texts]
    hashes = TokenizedTexts.between_white_space(pa.array(texts, pa.string())).hashes()
    assert hashes.sizes.tolist() == list(map(len, expected))
    words = [word for tokens in expected for word in tokens]
    assert (
        len(set(zip(words, hashes.values, strict=True)))
        == len(set(words))
        == len(set(hashes.values))
    )


def test_letter_tokenizer_ignores_case_and_punctuation_in_any_script():
    plain, punctuated = TokenizedTexts.of_letters(
        pa.array(["qué tal 9 мир", "«¿QUÉ—tal?» 9, Мир…"])
    ).hashes()
    assert plain.tolist() == punctuated.tolist()


def test_slices_respect_size_limits_and_preserve_all_rows():
    texts = pa.array(
        ["x" * size for size in (1, 1, 1, 500, 40, 40, 40, 0)] + [None] * 9
    )
    batches = [
        batch.to_pylist() for (batch,) in iter_slices(texts, max_bytes=100, max_rows=4)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert all(
        len(batch) <= 4 and sum(len(text or "") for text in batch[:-1]) <= 100
        for batch in batches
    )


def test_search_sorted_counts_values_less_than_or_equal_to_probe(spark):
    probes = spark.createDataFrame([(None,), (0,), (1,), (4,), (7,), (8,)], "value int")
    result = probes.select(search_sorted(F.lit([1, 3, 5, 7]), 4, F.col("value")))
    assert [count for (count,) in result.collect()] == [0, 0, 1, 2, 4, 4]


def test_sample_is_capped_per_class_and_ignores_partitioning_and_duplicates(spark):
    df = spark.range(9000).selectExpr(
        "IF(id < 5, 'rare', 'common') AS kind", "IF(id % 3 = 2, 2, id) AS item"
    )
    sampled_rows = sorted_rows_of(sample_per_class(df, "kind", "item", 20))
    assert [
        sum(kind == label for kind, _ in set(sampled_rows))
        for label in ("rare", "common")
    ] == [5, 20]
    assert (
        sorted_rows_of(sample_per_class(df.repartition(7), "kind", "item", 20))
        == sampled_rows
    )


def test_tasks_run_without_package_installed_on_executors():
    text_functions = [
        SpotSigs().signature_sets,
        partial(ngram_join.shingle_sets, width=3),
        language._extract_features,
    ]
    payload = cloudpickle.dumps(
        (
            embeddings._route_vectors,
            [*text_functions, toxicity._hash_terms, quotations._parse_messages],
        )
    )
    script = "import pickle, sys, pyarrow; sys.modules['quaystar'] = None\n"
    script += "[function(pyarrow.array(['the red fox'])) for function in pickle.load(sys.stdin.buffer)[1]]"
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)
