"""Hierarchical language identification: predict the family, then the language within it.

Both steps use voting among one-vs-one linear support vector machines (SVMs) over hashed byte trigrams and words. An
SVM that only separates two closely related languages can devote all its weights to their differences, and the number
of SVMs is quadratic in the family size instead of the total number of languages.

Each SVM is trained in its own task on a bounded sample. Prediction is a single pass over untruncated texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.execution import stage
from quaystar.llm.arrays import (
    SPARSE_ROW_SCHEMA,
    RaggedArray,
    to_sparse_rows,
    to_struct_array,
    text_udf,
)
from quaystar.llm.frames import sample_per_class
from quaystar.llm.words import SPACE, TokenizedTexts
from quaystar.operators.relational import project

UNDETERMINED = "und"
# ISO 639-1 codes of widely written languages, by family. Any other language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "ur"),
    "austronesian": ("id", "ms", "tl"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
FEATURE_BITS = 13
# Training data is augmented with excerpts of these character lengths, so that the model also handles short texts.
EXCERPT_LENGTHS = (12, 25, 50, 120)
# Key of the top-level classifier, which predicts the family.
_ROOT_FAMILY = ""
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM for each pair of classes in ``entrants``, in :func:`itertools.combinations` order."""

    entrants: Sequence[str]
    machines: np.ndarray

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's class with the most votes and its minimum pairwise probability, which breaks ties."""
        # An SVM trained with the squared hinge loss estimates 2p - 1.
        probs = np.clip((1 + (features @ self.machines.T).astype(np.float64)) / 2, 0, 1)
        votes = np.zeros((len(features), len(self.entrants)))
        min_probs = np.ones((len(features), len(self.entrants)))
        for pair_prob, (first, second) in zip(
            probs.T, combinations(range(len(self.entrants)), 2)
        ):
            for class_index, class_prob in (
                (first, pair_prob),
                (second, 1 - pair_prob),
            ):
                votes[:, class_index] += class_prob > 0.5
                min_probs[:, class_index] = np.minimum(
                    min_probs[:, class_index], class_prob
                )
        best = np.argmax(votes + min_probs / 2, axis=1)
        return (
            np.array(self.entrants, object)[best],
            min_probs[np.arange(len(best)), best],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family. Empty if there was no usable training data."""

    tournaments: Mapping[str, OneVsOneClassifier]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, where the score is P(family) * P(language | family)."""
        return text_udf(self._predict, "lang_pred string, score double")(text)

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.tournaments:
            features = _extract_features(texts)
            has_letter = np.asarray(
                pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
            )
            families, family_probs = self.tournaments[_ROOT_FAMILY].play(features)
            for family in set(families):
                rows = np.flatnonzero((families == family) & has_letter)
                languages[rows], language_probs = self.tournaments[family].play(
                    features[rows]
                )
                scores[rows] = family_probs[rows] * language_probs
        return to_struct_array(
            lang_pred=pa.array(languages, pa.string()), score=scores.round(4)
        )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, replacing existing columns with those names.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model is empty.
    Exact ties go to the alphabetically first family and language.
    """
    prediction = model.predict(text)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = 0.5,
    languages: Sequence[str] = (),
) -> DataFrame:
    """Return, unchanged, the rows whose detected language scores at least ``min_score`` and is in ``languages``, if given.

    A text with no signal at either step scores about 0.25. An empty model gives no basis for dropping a text, so in
    that case every text containing a letter is kept, unless ``languages`` is given.
    """
    if not model.tournaments and not languages:
        return docs.where(F.col(text).rlike(_LETTER_PATTERN))
    prediction = model.predict(text)
    language = prediction["lang_pred"]
    is_allowed = language.isin(*languages) if languages else language != UNDETERMINED
    return docs.where(is_allowed & (prediction["score"] >= min_score))


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    per_language: int = 600,
    cost: float = 4.0,
) -> LanguageModel:
    """Train on at most ``per_language`` distinct texts per ``label``. ``cost`` is the SVM error penalty (C).

    Rows whose label is null or ``und``, or whose text is null or has no letters, are excluded from training.
    """
    labelled = project(docs, text=F.col(text), language=F.col(label).cast("string"))
    valid_docs = labelled.where(
        (F.col("language") != UNDETERMINED) & F.col("text").rlike(_LETTER_PATTERN)
    )
    sampled_docs = sample_per_class(valid_docs, "language", "text", per_language)
    sample = stage(sampled_docs, "language-sample", seen=F.collect_set("language"))
    family_by_language = {
        language: f"family {family}"
        for family, members in families.items()
        for language in members
    }
    members: dict[str, list[str]] = {}
    for language in sorted(sample.metrics["seen"]):
        members.setdefault(
            family_by_language.get(language, f"only {language}"), []
        ).append(language)
    if not members:
        return LanguageModel({})
    classes_by_level = {_ROOT_FAMILY: sorted(members), **members}
    class_pairs = [
        (level, *pair)
        for level, names in classes_by_level.items()
        for pair in combinations(names, 2)
    ]
    group_pairs = [
        [members[name] if level == _ROOT_FAMILY else [name] for name in pair]
        for level, *pair in class_pairs
    ]
    weights = _fit_pairwise_svms(sample.rows, group_pairs, cost)
    levels = np.array([level for level, _, _ in class_pairs], object)
    return LanguageModel(
        {
            level: OneVsOneClassifier(names, weights[levels == level])
            for level, names in classes_by_level.items()
        }
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative hashed trigram and word frequencies, giving unit-norm rows."""
    words = TokenizedTexts.of_letters(texts)
    num_features = 1 << FEATURE_BITS
    data = np.concatenate([words.text.values, np.full(3, SPACE, np.uint8)])
    trigrams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)) & np.uint32(
        0xFFFFFF
    )
    trigram_buckets = (trigrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
    # Discard trigrams that span a word boundary by assigning them to an out-of-range bucket.
    trigram_buckets[data[1:-2] == SPACE] = num_features
    hashes = words.hashes()
    word_buckets = hashes.with_values(
        (hashes.values >> np.uint64(64 - FEATURE_BITS)).astype(np.uint32)
    )
    counts = np.zeros((len(texts), num_features), np.float32)
    for row, *buckets in zip(
        counts, words.text.with_values(trigram_buckets), word_buckets
    ):
        row[:] = np.bincount(np.concatenate(buckets), minlength=num_features)[
            :num_features
        ]
    counts /= np.maximum(counts.sum(1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def _fit_pairwise_svms(
    sample: DataFrame, group_pairs: Sequence[Sequence[Sequence[str]]], cost: float
) -> np.ndarray:
    """Fit one row of SVM weights for each pair of language groups, with the first group as the positive class."""
    if not group_pairs:
        return np.zeros((0, 1 << FEATURE_BITS), np.float32)
    label_rows = [
        {"duel": pair_id, "language": language, "sign": sign}
        for pair_id, groups in enumerate(group_pairs)
        for sign, group in zip((1.0, -1.0), groups)
        for language in group
    ]
    # Broadcast the label lookup table, which has one row per language in each pair.
    pair_labels = F.broadcast(
        sample.sparkSession.createDataFrame(pa.Table.from_pylist(label_rows))
    )
    excerpts = F.array(
        "text", *[F.substring("text", size + 1, size) for size in EXCERPT_LENGTHS]
    )
    augmented = sample.select(
        "language",
        F.xxhash64("text").alias("source"),
        F.posexplode(excerpts).alias("part", "extract"),
    )
    # Unlike raw text, feature vectors have a bounded size, which bounds the input of each training task.
    encode = text_udf(
        lambda texts: to_sparse_rows(_extract_features(texts)), SPARSE_ROW_SCHEMA
    )
    encoded = augmented.withColumn("features", encode("extract")).select(
        "language", "source", "part", "features.*"
    )

    def fit_pair(group_key: tuple[pa.Scalar, ...], examples: pa.Table) -> pa.Table:
        ordered = examples.sort_by(
            [(column, "ascending") for column in ("source", "part", "sign")]
        )
        return pa.table(
            {"duel": [group_key[0].as_py()], "weights": [_fit_svm(ordered, cost)]}
        )

    by_pair = (
        encoded.join(pair_labels, "language")
        .repartition(4 * len(group_pairs), "duel")
        .groupBy("duel")
    )
    fitted = (
        by_pair.applyInArrow(fit_pair, "duel bigint, weights array<float>")
        .toArrow()
        .sort_by("duel")
    )
    return RaggedArray.from_arrow(fitted["weights"]).values.reshape(
        len(group_pairs), -1
    )


def _fit_svm(rows: pa.Table, cost: float, epochs: int = 8) -> np.ndarray:
    """Fit a linear SVM with the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = list(
        zip(
            RaggedArray.from_arrow(rows["columns"]),
            RaggedArray.from_arrow(rows["values"]),
        )
    )
    signs = np.asarray(rows["sign"])
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    # Balance the classes by penalizing minority-class errors more heavily.
    regularization = {
        sign: float(np.mean(signs == sign)) / cost for sign in (1.0, -1.0)
    }
    rng = np.random.default_rng(0)
    labels = signs.tolist()
    for _ in range(epochs):
        for i in rng.permutation(len(examples)).tolist():
            (indices, values), sign = examples[i], labels[i]
            gradient = (
                sign * float(weights[indices] @ values)
                - 1
                + regularization[sign] * duals[i]
            )
            if step := max(-duals[i], -gradient / (1 + regularization[sign])):
                duals[i] += step
                weights[indices] += step * sign * values
    return weights
