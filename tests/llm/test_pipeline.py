"""Pipeline tests using a synthetic corpus. Its toxic term and both of its languages are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quaystar.llm.frames import write_intermediate
from quaystar.llm.queries import (
    document_languages,
    held_out,
    read_table,
    toxicity_scores,
)
from tests.compare import sorted_rows_of
from tests.llm import corpus

SYLLABLES = {"en": "th er on ing wh ly", "fr": "eau ou qu ai ette è"}
CLEAN = range(200)
TOXIC = range(200, 260)
WORDLESS = range(260, 264)
COPIES = range(264, 304)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    languages = ["en", "fr"] * 152
    texts = [
        corpus.random_text(
            rng, 20_000 if key == 199 else 150, SYLLABLES[languages[key]]
        )
        for key in [*CLEAN, *TOXIC]
    ]
    texts = [
        text + " you grobnik" * 2 * (key in TOXIC) for key, text in enumerate(texts)
    ] + [None, "", "12 34", "?!"]
    texts += [
        corpus.apply_random_edits(rng, texts[key % 10], key % 2) for key in COPIES
    ]
    docs = spark.createDataFrame(
        list(zip(range(304), texts, languages, strict=True)),
        "doc_id bigint, text string, lang string",
    )
    corpus.with_conflicting_columns(
        docs.union(docs.where("doc_id = 50"))
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = spark.range(0, 304, 3).select(
        F.col("id").alias("doc_id"), F.col("id").isin(*TOXIC).cast("int").alias("toxic")
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs = read_table(spark, folder, "documents")
    for (stage_name, apply), dropped_ids in zip(
        corpus_pipeline.STAGES, (TOXIC, WORDLESS, COPIES)
    ):
        filtered_df = write_intermediate(apply(spark, docs, folder), stage_name).rows
        assert filtered_df.columns == docs.columns
        assert set(filtered_df.collect()) == {
            row for row in docs.collect() if row.doc_id not in dropped_ids
        }
        docs = filtered_df


def test_pipeline_packs_every_clean_document_once(spark, folder):
    word_counts = dict(
        read_table(spark, folder, "documents")
        .selectExpr("doc_id", "size(split(text, ' '))")
        .collect()
    )
    packed_lengths = (
        corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("piece_length")
    )
    assert dict(packed_lengths.collect()) == {
        key: word_counts[key] + 1 for key in CLEAN
    }


@pytest.mark.parametrize("apply", [apply for _, apply in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, folder, apply):
    assert (
        apply(spark, read_table(spark, folder, "documents").limit(0), folder).collect()
        == []
    )


def test_held_out_labels_do_not_leak_into_training(spark, folder, tmp_path):
    for table_name, column, wrong_label in (
        ("documents", "lang", "de"),
        ("labels", "toxic", 1),
    ):
        corrupted_label = F.when(held_out(), wrong_label).otherwise(F.col(column))
        read_table(spark, folder, table_name).withColumn(
            column, corrupted_label
        ).write.parquet(f"{tmp_path}/{table_name}.parquet")
    for query in (toxicity_scores, document_languages):
        assert sorted_rows_of(query(spark, tmp_path)) == sorted_rows_of(
            query(spark, folder)
        )
