"""Queries that run each operator on a full corpus table with production settings.

A corpus folder contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.llm.arrays import RaggedArray, to_struct_array, text_udf
from quaystar.llm.byte_pairs import BATCH_LIMITS, BytePairCodec
from quaystar.llm.embeddings import find_near_duplicate_vectors
from quaystar.llm.frames import ensure_min_partitions
from quaystar.llm.hilbert import assign_shards
from quaystar.llm.language import fit_language_model, identify_language
from quaystar.llm.ngram_join import ngram_join
from quaystar.llm.packing import pack_documents
from quaystar.llm.spot_signatures import find_spot_duplicates
from quaystar.llm.toxicity import fit_toxicity, score_toxicity
from quaystar.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from quaystar.llm.words import TokenizedTexts, utf8_bytes
from quaystar.operators.relational import project

SHARDS = 16
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Brute-force DuckDB reference implementations of three of the queries. Suitable for small tables only.
EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

SHINGLE_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 1, 2)), lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2]))) AS shingle
    FROM words WHERE len(w) > 0
), sets AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sets a JOIN sets b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
"""

# Covers rule-based classification only. The verdict is null when no rule matches.
URL_VERDICTS_SQL = """
WITH rules(suffix, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, suffix || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(suffix || prefix) DESC) = 1
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate vectors within each label, using a cosine similarity threshold of 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), within="label", cosine=0.98
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, clustered by language, source and size."""
    text = F.coalesce("text", F.lit(""))
    text_stats = {"size": F.octet_length(text).cast("bigint") + 1, "crc": F.crc32(text)}
    doc_metadata = project(
        read_table(spark, folder, "documents"), "doc_id", "lang", "source", **text_stats
    )
    return project(
        assign_shards(doc_metadata, ["lang", "source", "size"], SHARDS, weight="size"),
        "doc_id",
        "size",
        text_crc32="crc",
        law="'bytes'",
        shard="shard",
        slot="slot",
        grown_shard="int(NULL)",
        curve_index="curve_index",
    )


def shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.9."""
    return ngram_join(read_table(spark, folder, "documents"), width=3, similarity=0.9)


def spot_signature_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate documents using spot signatures and a Jaccard similarity threshold of 0.8."""
    return find_spot_duplicates(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the labels of the training split."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity(
        documents, read_table(spark, folder, "labels").where(~held_out())
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to character models trained on matches."""
    return classify_urls(
        read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def pack_by_words(documents: DataFrame) -> DataFrame:
    """Pack documents, counting one token per word plus an end-of-document token."""
    count_words = text_udf(
        lambda texts: pa.array(TokenizedTexts.between_white_space(texts).starts.sizes),
        "bigint",
    )
    return pack_documents(
        project(documents, "doc_id", n_tokens=count_words("text") + 1)
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of 512 to 8,192 tokens and return the position of each piece."""
    return pack_by_words(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the declared languages of the training split."""
    documents = read_table(spark, folder, "documents")
    predictions = identify_language(
        documents, fit_language_model(documents.where(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded bytes."""
    codec = BytePairCodec.load(VOCABULARY)

    def sha256(rows: RaggedArray) -> pa.Array:
        return pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string())

    def compute_digests(texts: pa.Array) -> pa.StructArray:
        encoded = codec.encode(texts)
        ids = RaggedArray.from_arrow(encoded)
        return to_struct_array(
            n_tokens=ids.sizes,
            ids_sha256=sha256(ids.with_values(ids.values.astype("<u4"))),
            decoded_sha256=sha256(utf8_bytes(codec.decode(encoded))),
        )

    digest_udf = text_udf(
        compute_digests,
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        **BATCH_LIMITS,
    )
    documents = ensure_min_partitions(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return project(documents, "doc_id", digests=digest_udf("text")).select(
        "doc_id", "digests.*"
    )
