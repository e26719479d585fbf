"""The insults and the groups they target are fictional test data."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quaystar.llm.queries import held_out, read_table, toxicity_scores
from quaystar.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.compare import sorted_rows_of
from tests.llm import corpus


def labelled(spark, rows):
    df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id bigint, text string, toxic int",
    )
    return corpus.with_conflicting_columns(df)


def accuracy(scored_df) -> float:
    return scored_df.agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int"))
    ).first()[0]


def test_learns_term_interactions_that_a_linear_model_cannot(spark):
    rng = random.Random(0)
    phrases = {
        "filthy martians": 1,
        "filthy dishes": 0,
        "soapy martians": 0,
        "soapy dishes": 1,
    }
    df = labelled(
        spark,
        [
            (f"{corpus.random_text(rng, 20)} {phrase}", toxic)
            for phrase, toxic in [*phrases.items()] * 300
        ],
    )
    train_df = df.where("doc_id < 900")
    test_df = df.where("doc_id >= 900")
    assert accuracy(score_toxicity(test_df, fit_toxicity(train_df, train_df))) > 0.97
    linear_model = fit_toxicity(
        train_df, train_df, training=replace(TrainingConfig(), factors=0)
    )
    assert accuracy(score_toxicity(test_df, linear_model)) < 0.8


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    rows = [
        (corpus.random_text(rng, 40) + " you Grobnik!" * toxic, toxic)
        for toxic in [0, 0, 0, 1] * 60
    ]
    return labelled(
        spark, [*rows, (None, 0), ("", 0), ("grobnik", None), ("grobnik", 7)]
    )


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, examples):
    model = fit_toxicity(examples, examples)
    long_text = "quiet harbour " * 50_000
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        long_text,
        long_text + "you grobnik " * 2000,
        "«YOU GROBNIKS»",
    ]
    docs_df = corpus.documents(spark, [(None, text) for text in texts]).withColumn(
        "score", F.lit("mine")
    )
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.columns == [*docs_df.columns, "predicted"]
    rows = scored_df.collect()
    assert [row.predicted for row in rows] == [0] * (len(texts) - 2) + [1, 1]
    assert all(0 <= row.score <= 1 for row in rows) and rows[0].score == rows[1].score
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:-2]


def test_model_is_invariant_to_duplicates_and_partitioning(examples):
    config = TrainingConfig(per_class=50, steps=50)
    duplicated_df = examples.union(examples).repartition(5)
    base_score, duplicated_score = (
        fit_toxicity(df, df, training=config).score("text")
        for df in (examples, duplicated_df)
    )
    assert sorted_rows_of(examples.select("doc_id", base_score)) == sorted_rows_of(
        examples.select("doc_id", duplicated_score)
    )


@pytest.mark.parametrize("known", ["false", "toxic = 0", "toxic = 1"])
def test_predicts_non_toxic_when_training_data_lacks_a_class(examples, known):
    model = fit_toxicity(examples.where(known), examples)
    assert score_toxicity(examples, model).where("score > 0.01").isEmpty()
    assert score_toxicity(examples.limit(0), model).collect() == []


def test_precision_and_recall_on_held_out_documents(spark, sample):
    data_dir = sample.parent / "sf0.1"
    scored_df = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    true_positives, flagged_count, toxic_count = scored_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives / flagged_count > 0.95 and true_positives / toxic_count > 0.9


def test_learns_large_insult_vocabulary(spark):
    rng = random.Random(2)
    insults = ["".join(rng.choices("bcdfghjpqwxz", k=8)) for _ in range(1200)]
    shuffled = [
        insult for _ in range(12) for insult in rng.sample(insults, len(insults))
    ]
    toxic_rows = [
        (" ".join([corpus.random_text(rng, 10), *shuffled[start : start + 6]]), 1)
        for start in range(0, len(shuffled), 6)
    ]
    train_df = labelled(
        spark, toxic_rows + [(corpus.random_text(rng, 10), 0) for _ in range(4000)]
    )
    test_df = labelled(
        spark,
        [(corpus.random_text(rng, 10) + f" {insult}" * 40, 1) for insult in insults],
    )
    assert accuracy(score_toxicity(test_df, fit_toxicity(train_df, train_df))) > 0.99


@pytest.mark.parametrize("edits", [0, 3], ids=["exact_copies", "near_copies"])
def test_per_language_recall_is_robust_to_heavily_duplicated_toxic_text(
    spark, sample, edits
):
    rng = random.Random(3)
    data_dir = sample.parent / "sf0.1"
    df = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    train_df = df.where(~held_out()).select("doc_id", "text", "toxic")
    toxic_text = (
        train_df.where("toxic = 1 AND length(text) > 6000")
        .orderBy(F.length("text"), "doc_id")
        .first()
        .text
    )
    duplicates = [
        (-1 - i, corpus.apply_random_edits(rng, toxic_text, edits), 1)
        for i in range(train_df.count() // 2)
    ]
    skewed_df = train_df.union(spark.createDataFrame(duplicates, train_df.schema))
    scored_df = score_toxicity(df.where(held_out()), fit_toxicity(skewed_df, skewed_df))
    recalls = dict(
        scored_df.where("toxic = 1").groupBy("lang").avg("predicted").collect()
    )
    assert len(recalls) == 4 and min(recalls.values()) > 0.75, recalls
    assert accuracy(scored_df.where("predicted = 1")) > 0.95
