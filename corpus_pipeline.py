"""Build packed training sequences: filter out toxic, unidentified-language and duplicate documents, then pack the rest.

Every stage takes a session, the previous stage's output and the corpus directory. All but the last are filters that
return the retained rows unchanged, with all their columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaystar.execution import scratch_path, scratch_scope, write
from quaystar.llm.language import fit_language_model, filter_by_language
from quaystar.llm.ngram_join import drop_near_duplicates
from quaystar.llm.queries import held_out, pack_by_words, read_table
from quaystar.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents with a classifier trained on the corpus labels. Drops nothing if either class is missing."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return drop_toxic(
        docs, fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages declared in the documents."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest ``doc_id`` per near-duplicate cluster. Texts without words are retained."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence."""
    return pack_by_words(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's output is written to shared storage and read back, and its intermediate tables are then removed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write(transform(spark, docs, sf_dir), path).rows
    return docs
