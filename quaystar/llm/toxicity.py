"""Toxicity scores from a factorization machine over hashed terms (Rendle, "Factorization machines", 2010).

Every term has a linear weight and a short latent vector, and each pair of terms in a text adds the dot product of their
vectors to the score. An insult together with the name of a group can therefore score higher than the two separately.

Spark hashes and counts the terms in a bounded, deduplicated sample of labelled texts. Each term significantly
associated with toxicity gets a dedicated feature, and all other terms are hashed into buckets, so none is dropped. The
model is fitted on that small, sparse table. Scoring is a single pass over the full texts, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.execution import stage
from quaystar.llm.arrays import (
    SPARSE_ROW_SCHEMA,
    RaggedArray,
    to_struct_array,
    text_udf,
)
from quaystar.llm.frames import sample_per_class
from quaystar.llm.words import TokenizedTexts
from quaystar.operators.relational import aggregate, project

# Word prefixes of these byte lengths also count as terms, which catches unseen inflections of a slur.
STEM_BYTES = (5, 7)
# A term is significant if its G statistic against the label exceeds this critical value (p = 0.001).
G_TEST_THRESHOLD = 10.83
# In texts with more words than this, term counts are scaled down as the length grows.
SHORT_TEXT_WORDS = 400
# One row of seeds per LSH band. A band combines the next term hash after each of its seeds. Two texts nearly always
# collide in some band if they share 90% of their terms, and hardly ever if they share half.
_SKETCH_SEEDS = np.random.default_rng(0).integers(-(2**63), 2**63, (16, 16))


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``per_class`` caps the number of documents sampled for each label.

    ``weight_penalty`` is divided by the number of examples, so weight regularization weakens as the sample grows.
    """

    per_class: int = 5_000
    buckets: int = 1 << 18
    factors: int = 8
    steps: int = 400
    batch_rows: int = 256
    weight_rate: float = 0.1
    factor_rate: float = 0.02
    weight_penalty: float = 0.3
    factor_penalty: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Maps terms to features: one per significant term in ``telling``, then ``buckets`` hash buckets for the rest."""

    telling: np.ndarray
    buckets: int

    @property
    def width(self) -> int:
        return len(self.telling) + self.buckets

    def features(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's sparse feature vector as column indices and values."""
        terms = _hash_terms(texts)
        vocab_indices = np.asarray(
            pc.index_in(terms.values, pa.array(self.telling, pa.int64())).fill_null(-1)
        )
        feature_indices = np.where(
            vocab_indices >= 0,
            vocab_indices,
            len(self.telling) + terms.values % self.buckets,
        )
        cells, counts = np.unique(
            terms.owners * self.width + feature_indices, return_counts=True
        )
        columns = RaggedArray(
            cells % self.width,
            np.searchsorted(cells, np.arange(len(terms) + 1) * self.width),
        )
        word_counts = terms.sizes / (1 + len(STEM_BYTES))
        length_norm = np.sqrt(np.maximum(word_counts / SHORT_TEXT_WORDS, 1))
        return columns, np.log1p(counts / np.repeat(length_norm, columns.sizes))


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score as having no known terms."""

        def score_batch(texts: pa.Array) -> pa.Array:
            columns, values = self.vocabulary.features(texts)
            used, columns = _reindex_columns(columns, self.vocabulary.width)
            return pa.array(
                _forward_pass(
                    self.bias, self.weights[used], self.factors[used], columns, values
                )[0].round(9)
            )

        return text_udf(score_batch, "double")(text)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0), replacing columns with those names."""
    score = model.score(text)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(model.score(text) < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the documents whose ``key`` has a ``label`` of 0 or 1 in ``labels``, weighting both classes equally.

    Null keys and other labels are ignored, and null text is treated as empty. Duplicate rows count once, and a key
    with both labels counts for both. If a key has several texts, the maximum is used. Duplicates and near-duplicates
    with the same label are reduced to the lowest key. If either class has no examples, the result is a constant model
    that scores every text close to 0.
    """
    valid_labels = project(
        labels, key=key, label=F.col(label).try_cast("double")
    ).where("key IS NOT NULL AND label IN (0, 1)")
    texts = project(docs, key=key, text=text)
    deduplicated = stage(
        _deduplicate_examples(texts, valid_labels), "toxicity-originals"
    ).rows
    # At most 2 * per_class rows are broadcast, so the corpus is never shuffled.
    sampled_keys = F.broadcast(
        sample_per_class(deduplicated, "label", "key", training.per_class)
    )
    examples = aggregate(
        texts.join(sampled_keys, "key"), "key", "label", text=F.max("text")
    )
    sample = stage(examples, "toxicity-sample", toxic=F.count_if(F.col("label") == 1))
    n_toxic = sample.metrics["toxic"]
    n_clean = sample.count - sample.metrics["toxic"]
    if not n_toxic or not n_clean:
        return ToxicityModel(
            Vocabulary(np.zeros(0, np.int64), 1),
            np.array([-9.0]),
            np.zeros(1),
            np.zeros((1, 0)),
        )
    vocabulary = Vocabulary(
        _select_toxic_terms(sample.rows, n_toxic, n_clean), training.buckets
    )

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        columns, values = vocabulary.features(texts)
        fields = {
            "columns": columns.values.astype(np.int32),
            "values": values.astype(np.float32),
        }
        return to_struct_array(
            **{
                name: columns.with_values(data).to_arrow()
                for name, data in fields.items()
            }
        )

    encode_udf = text_udf(encode_batch, SPARSE_ROW_SCHEMA)
    encoded = project(
        sample.rows,
        "label",
        order=F.xxhash64("key", "label"),
        features=encode_udf("text"),
    )
    return _fit_factorization_machine(
        vocabulary, encoded.select("label", "order", "features.*").toArrow(), training
    )


def _hash_terms(texts: pa.Array) -> RaggedArray:
    """Hash each text's words and their stems."""
    words = TokenizedTexts.of_letters(texts)
    variants = [
        words.hashes().values,
        *(words.hashes(size).values + np.uint64(size) for size in STEM_BYTES),
    ]
    return RaggedArray(
        np.stack(variants, axis=1).ravel().view(np.int64),
        words.starts.offsets * len(variants),
    )


def _reindex_columns(
    columns: RaggedArray, width: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return the column indices in use, and the rows remapped to positions in that array."""
    is_used = np.zeros(width, bool)
    positions = np.empty(width, np.intp)
    is_used[columns.values] = True
    used = np.flatnonzero(is_used)
    positions[used] = np.arange(len(used))
    return used, columns.with_values(positions[columns.values])


def _forward_pass(
    bias: np.ndarray,
    weights: np.ndarray,
    factors: np.ndarray,
    columns: RaggedArray,
    values: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each text's toxicity probability and, for each factor, its weighted sum over the text's features."""
    nonempty = np.flatnonzero(columns.sizes)

    def dot_rows(parameters: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Compute each row's dot product separately, so its rounding error does not depend on earlier rows."""
        row_sums = np.zeros(len(columns), inputs.dtype)
        row_sums[nonempty] = np.add.reduceat(
            parameters.take(columns.values) * inputs, columns.offsets[nonempty]
        )
        return row_sums

    factor_sums = [dot_rows(factor, values) for factor in factors.T]
    # The sum over all pairwise interactions is (square of the sum - sum of the squares) / 2.
    interactions = sum(map(np.square, factor_sums)) - dot_rows(
        np.einsum("ij,ij->i", factors, factors), values**2
    )
    return (
        0.5 + 0.5 * np.tanh((bias + dot_rows(weights, values) + interactions / 2) / 2),
        factor_sums,
    )


def _compute_band_hashes(texts: pa.Array) -> pa.Array:
    """Compute each text's LSH band hashes. A text with no words gets all zeros."""
    bands = np.zeros((len(texts), len(_SKETCH_SEEDS)), np.int64)
    for row, terms in enumerate(_hash_terms(texts).distinct()):
        if len(terms):
            bands[row] = terms.take(
                np.searchsorted(terms, _SKETCH_SEEDS), mode="wrap"
            ).sum(1)
    return RaggedArray.from_sizes(
        bands.ravel(), np.full(len(texts), len(_SKETCH_SEEDS))
    ).to_arrow()


def _deduplicate_examples(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each ``label`` and ``key`` whose text shares no LSH band with a lower key of the same label."""
    sketches = project(
        texts, "key", sketch=text_udf(_compute_band_hashes, "array<bigint>")("text")
    ).join(labels.distinct(), "key")
    bands = sketches.selectExpr(
        "label", "key", "posexplode_outer(sketch) AS (place, band)"
    )
    min_keys = aggregate(bands, "label", "place", "band", key=F.min("key"))
    return (
        aggregate(min_keys, "label", "key", led="count(*)")
        .where(f"led >= {len(_SKETCH_SEEDS)}")
        .drop("led")
    )


def _select_toxic_terms(sample: DataFrame, n_toxic: int, n_clean: int) -> np.ndarray:
    """Select all terms significantly associated with toxicity. In a hash bucket, they would bias colliding terms."""
    distinct_terms_udf = text_udf(
        lambda texts: _hash_terms(texts).distinct().to_arrow(), "array<bigint>"
    )
    doc_terms = project(
        sample, "label", term=F.explode_outer(distinct_terms_udf("text"))
    )
    counts = aggregate(
        doc_terms, "term", texts=F.count("term"), toxic=F.sum("label")
    ).where("texts > 1")

    @F.arrow_udf("boolean")
    def is_significant(positives: pa.Array, texts: pa.Array) -> pa.Array:
        g_stat, lift = _compute_association(
            np.asarray(positives), np.asarray(texts), n_toxic, n_clean
        )
        return pa.array((lift > 0) & (g_stat > G_TEST_THRESHOLD))

    return np.sort(
        np.asarray(
            counts.where(is_significant("toxic", "texts"))
            .select("term")
            .toArrow()["term"]
        )
    )


def _compute_association(
    positives: np.ndarray, texts: np.ndarray, n_toxic: int, n_clean: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each feature's G statistic and log lift.

    ``texts`` is the number of documents that contain each feature, and ``positives`` is how many of those are toxic.
    """

    def log_likelihood(
        positives: np.ndarray | int, total: np.ndarray | int
    ) -> np.ndarray:
        """Return the log-likelihood of ``positives`` toxic texts out of ``total``, at the observed rate."""
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(total, 1))
            for n in (positives, total - positives)
        )

    n_total = n_toxic + n_clean
    gain = (
        log_likelihood(positives, texts)
        + log_likelihood(n_toxic - positives, n_total - texts)
        - log_likelihood(n_toxic, n_total)
    )
    return 2 * gain, np.log((positives + n_toxic / n_total) / n_toxic) - np.log(
        (texts - positives + n_clean / n_total) / n_clean
    )


def _compute_feature_scales(
    columns: RaggedArray, labels: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the scales of each feature's weight and latent vector. Both are 0 for features absent from the sample."""
    counts = np.zeros((2, width))
    for row_columns, label in zip(columns, labels.astype(int)):
        counts[label, row_columns] += 1
    doc_counts = counts.sum(0)
    n_toxic = int(labels.sum())
    g_stat, lift = _compute_association(
        counts[1], doc_counts, n_toxic, len(labels) - n_toxic
    )
    doc_freq = doc_counts / (len(labels) + 1)
    confidence = (lift > 0) * (1 - 9 / np.maximum(g_stat, 9))
    # There are enough rare terms to overfit the sample, so scale them down unless they are significant.
    scale = np.where((lift > 0) & (g_stat > G_TEST_THRESHOLD), 1, np.sqrt(doc_freq))
    # Allow large weights only where the association is clear, and large vectors only for terms that are not ubiquitous.
    return (scale * (0.1 + lift**2 / 8 * confidence)).astype(np.float32), (
        scale * (1 - doc_freq)
    ).astype(np.float32)


def _fit_factorization_machine(
    vocabulary: Vocabulary, examples: pa.Table, training: TrainingConfig
) -> ToxicityModel:
    """Minimise the logistic loss with Adam on class-balanced mini-batches.

    Parameters are updated and regularized in units of their feature's scale, and only by batches with that feature.
    """
    columns = RaggedArray.from_arrow(examples["columns"])
    values = RaggedArray.from_arrow(examples["values"])
    labels = np.asarray(examples["label"], np.float32)
    width = vocabulary.width
    order = np.argsort(np.asarray(examples["order"]))
    rows_by_class = [order[labels[order] == label] for label in (0, 1)]
    rng = np.random.default_rng(training.seed)
    weight_scales, factor_scales = _compute_feature_scales(columns, labels, width)
    scales = (np.ones(1, np.float32), weight_scales, factor_scales[:, None])
    penalties = (0, training.weight_penalty / len(labels), training.factor_penalty)
    learning_rates = (training.weight_rate, training.weight_rate, training.factor_rate)
    initial_values = (
        np.zeros(1),
        np.zeros(width),
        rng.normal(0, 0.01, (width, training.factors)),
    )
    parameters = [initial.astype(np.float32) for initial in initial_values]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )

    for step in range(1, training.steps + 1):
        rows = np.concatenate(
            [
                rng.choice(class_rows, training.batch_rows // 2)
                for class_rows in rows_by_class
            ]
        )
        used, batch = _reindex_columns(columns.take(rows), width)
        indices = ([0], used, used)
        current, batch_scales = (
            [array.take(idx, 0) for array, idx in zip(arrays, indices)]
            for arrays in (parameters, scales)
        )
        gradients = _compute_gradients(
            *map(np.multiply, current, batch_scales),
            batch,
            values.take(rows).values,
            labels[rows],
        )
        lr_scale = (
            (1 - step / (training.steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for i, idx in enumerate(indices):
            gradient = gradients[i] * batch_scales[i] + penalties[i] * current[i]
            first_moments[i][idx] = m = (
                0.9 * first_moments[i].take(idx, 0) + 0.1 * gradient
            )
            second_moments[i][idx] = v = (
                0.99 * second_moments[i].take(idx, 0) + 0.01 * gradient**2
            )
            parameters[i][idx] = current[i] - lr_scale * learning_rates[i] * m / (
                np.sqrt(v) + 1e-8
            )
    return ToxicityModel(vocabulary, *map(np.multiply, parameters, scales))


def _compute_gradients(
    bias: np.ndarray,
    weights: np.ndarray,
    factors: np.ndarray,
    columns: RaggedArray,
    values: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the gradients of a batch's mean loss with respect to the bias, weights and factors."""
    probabilities, factor_sums = _forward_pass(bias, weights, factors, columns, values)
    errors = (probabilities - labels).astype(np.float64) / len(labels)
    values = values.astype(np.float64)

    def sum_by_column(row_weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        return np.bincount(
            columns.values, np.repeat(row_weights, columns.sizes) * inputs
        ).astype(np.float32)

    factor_gradients = -sum_by_column(errors, values**2)[:, None] * factors
    for gradient, factor_sum in zip(factor_gradients.T, factor_sums):
        gradient += sum_by_column(errors * factor_sum, values)
    return errors.sum(), sum_by_column(errors, values), factor_gradients
