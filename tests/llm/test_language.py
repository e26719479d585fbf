"""Language identification tests using synthetic languages built from syllables and labelled with borrowed codes."""

import random

import pytest
from pyspark.sql import functions as F

from quaystar.llm.language import (
    UNDETERMINED,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from quaystar.llm.queries import document_languages, read_table
from tests.compare import sorted_rows_of
from tests.llm import corpus

# Languages in the same family share all but one of their syllables.
SYLLABLES = {
    "da": "sk hv en et or øj",
    "no": "sk hv en et or øy",
    "sv": "sk hv en et or öj",
    "es": "la de co ra me ción",
    "pt": "la de co ra me ção",
    "xx": "舟 海 港 風",
}


def labelled(spark, seed: int, rows_per_language: int):
    rng = random.Random(seed)
    rows = [
        (corpus.random_text(rng, rng.randint(15, 80), syllables), code)
        for code, syllables in SYLLABLES.items()
        for _ in range(rows_per_language)
    ]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def examples(spark):
    invalid_df = spark.createDataFrame(
        [("words", None), (None, "zz"), ("123", "zz"), ("words", UNDETERMINED)],
        ["text", "lang"],
    )
    return corpus.with_conflicting_columns(labelled(spark, 0, 60).union(invalid_df))


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, per_language=50)


def test_pairwise_classifiers_are_fitted_only_between_families_and_within_each_family(
    model,
):
    classifier_counts = {
        tuple(stage.entrants): len(stage.machines)
        for stage in model.tournaments.values()
    }
    families = ("family germanic", "family romance", "only xx")
    assert classifier_counts == {
        families: 3,
        ("da", "no", "sv"): 3,
        ("es", "pt"): 1,
        ("xx",): 0,
    }


def test_distinguishes_related_languages_in_unseen_texts(spark, model):
    predictions = identify_language(labelled(spark, 1, 100), model)
    assert predictions.where("lang = lang_pred").count() >= 0.97 * 600


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    rng = random.Random(2)
    mostly_portuguese = f"{corpus.random_text(rng, 3000, SYLLABLES['da'])} {corpus.random_text(rng, 60_000, SYLLABLES['pt'])}"
    docs = corpus.documents(
        spark,
        [
            (1, text)
            for text in (None, None, "", " 12 ?! 🚢", "舟海", mostly_portuguese)
        ],
    )
    predictions = identify_language(docs.withColumn("score", F.lit("mine")), model)
    assert predictions.columns == [*docs.columns, "score", "lang_pred"]
    rows = predictions.collect()
    assert [row.lang_pred for row in rows] == [UNDETERMINED] * 4 + ["xx", "pt"]
    assert [row.score for row in rows[:4]] == [0.0] * 4 and all(
        0 < row.score <= 1 for row in rows[4:]
    )


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, model):
    rng = random.Random(3)
    texts = [
        corpus.random_text(rng, 60, SYLLABLES["es"]),
        corpus.random_text(rng, 60, SYLLABLES["sv"]),
        "λιμάνι πλοίο θάλασσα",
        "42",
        None,
    ]
    docs = corpus.documents(spark, list(enumerate(texts)))
    assert filter_by_language(docs, model).collect() == docs.collect()[:2]
    assert (
        filter_by_language(docs, model, languages=["sv"]).collect()
        == docs.collect()[1:2]
    )


def test_duplicate_rows_and_partitioning_do_not_change_model(examples, model):
    refitted_model = fit_language_model(
        examples.union(examples).repartition(5), per_language=50
    )
    assert all(
        (refitted_model.tournaments[name].machines == stage.machines).all()
        for name, stage in model.tournaments.items()
    )


@pytest.mark.parametrize(
    "known, expected", [("false", (UNDETERMINED, 0.0)), ("lang = 'es'", ("es", 1.0))]
)
def test_model_fitted_on_zero_or_one_language(examples, known, expected):
    model = fit_language_model(examples.where(known))
    predictions = identify_language(examples.where("lang = 'da'"), model)
    assert sorted_rows_of(predictions.select("lang_pred", "score").distinct()) == [
        expected
    ]
    assert identify_language(examples.limit(0), model).collect() == []
    assert filter_by_language(examples, model).count() == examples.count() - 2


def test_held_out_predictions_match_declared_language(spark, sample):
    held_out_df = (
        document_languages(spark, sample)
        .where("held_out")
        .join(read_table(spark, sample, "documents"), "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
