"""Probabilistic record linkage of feed skippers to operational skippers, based on Fellegi and Sunter (1969).

The feed load matches a skipper on exact name, age and certification, so any birthday, promotion or
typo creates a new skipper. Here a *person* is one such feed key, and a *profile* is the same three values
in the operational tables. A person's candidates are the profiles with a similar or unknown age and a name
within edit distance 1. Age, certification and vessels sailed then disambiguate the candidates.

Match weights are learned from the data. Voyages reported by both sources provide true matches, and
pairing a person with an unrelated profile estimates how often the same agreement occurs by chance.
"""

from __future__ import annotations

import logging
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import WriteResult, run_concurrently, stage
from quaystar.functions.numbers import safe_divide
from quaystar.functions.text import strip
from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import VOYAGE_FEED
from quaystar.model.operational import (
    VOYAGE_SKIPPER_FK,
    VOYAGE_VESSEL_FK,
    SKIPPERS,
    VOYAGES,
)
from quaystar.model.spec import TableReader
from quaystar.operators.ordered import number_rows
from quaystar.operators.relational import (
    aggregate,
    follow,
    keep_last,
    join_lookup,
    filter_new_rows,
    project,
)
from quaystar.operators.similarity import find_similar_names
from quaystar.operators.validation import get_valid_records
from quaystar.site import Site

log = logging.getLogger(__name__)

PERSON_COLUMNS = ("nome", "idade", "certificacao")
PROFILE_COLUMNS = ("source_name", "source_age", "source_certification")

# Number of comparison levels per match feature. Level 0 is the closest agreement.
MATCH_FEATURES = {
    "name_edits": 2,
    "age_gap": 4,
    "certification_gap": 3,
    "vessel_gap": 2,
}

# Years between a person's expected age and a profile's age: the birthday tolerance, and the maximum for a candidate.
BIRTHDAY_GAP = 1.25
MAX_AGE_GAP = 3

MATCH_THRESHOLD = 0.5
TEST_SPLIT_MODULUS = 5


def _normalize_text(column: str) -> Column:
    return F.coalesce(F.lower(strip(column)), F.lit(""))


def _feed_skipper_records(records: DataFrame) -> DataFrame:
    return project(
        get_valid_records(records, VOYAGE_FEED),
        "idviagem",
        nome=_normalize_text("nomecondutor"),
        idade="idadecondutor",
        certificacao=_normalize_text("certificacao"),
        vessel=_normalize_text("nomebarco"),
        day=F.unix_date("datapartida"),
    ).where("nome <> ''")


def _profiled_skippers(source: TableReader) -> DataFrame:
    """Return operational skippers with their ``profile``: the lowest id with the same name, age and certification.

    An age of 0 means unknown.
    """
    skippers = project(
        source(SKIPPERS),
        "idcondutor",
        source_name=_normalize_text("nomecondutor"),
        source_age=F.greatest("idadecondutor", F.lit(0)),
        source_certification=_normalize_text("certificacao"),
    )
    return join_lookup(
        skippers,
        aggregate(skippers, *PROFILE_COLUMNS, profile=F.min("idcondutor")),
        PROFILE_COLUMNS,
    )


def _label_people(feed_df: DataFrame, voyages: DataFrame) -> DataFrame:
    """Label each person with a ``true_profile`` from shared voyages, if any, and a dataset split in ``role``.

    The feed reports ages as of the voyage date, and the operational tables as of one unspecified reference date.
    That date is estimated from the true matches, and ``expected_age`` is the person's age on it.
    """
    votes = aggregate(
        feed_df.join(voyages, "idviagem"),
        *PERSON_COLUMNS,
        "profile",
        "source_age",
        votes="count(*)",
    )
    top_profiles = keep_last(votes, PERSON_COLUMNS, ["votes", "profile"])
    labels = project(
        top_profiles, *PERSON_COLUMNS, true_profile="profile", true_age="source_age"
    )
    people = aggregate(
        feed_df, *PERSON_COLUMNS, records="count(*)", born="avg(day) / 365.25 - idade"
    )
    is_test = F.pmod(F.hash("true_profile"), F.lit(TEST_SPLIT_MODULUS)) == 0
    split = (
        F.when(F.isnull("true_profile"), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    staged = stage(
        people.join(labels, list(PERSON_COLUMNS), "left").withColumn("role", split),
        "feed-skippers",
        aged_in=F.expr(
            "avg(if(role = 'train' AND true_age > 0, born + true_age, NULL))"
        ),
    )
    reference_age = F.lit(staged.metrics["aged_in"]) - F.col("born")
    return staged.rows.withColumn(
        "expected_age", F.coalesce(F.round(reference_age, 3), "idade")
    )


def _pairs(people: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return candidate pairs, plus negative pairs for the training split, flagged ``by_chance``.

    Only distinct names are matched, and profiles are then joined on name and age together, so a common
    name does not cause join fan-out.
    """
    source_names = profiles.select("source_name").distinct().where("source_name <> ''")
    similar_names = find_similar_names(people.select("nome").distinct(), source_names)
    rounded_age = F.round("expected_age").cast("bigint")
    ages = F.array_union(
        F.sequence(rounded_age - MAX_AGE_GAP, rounded_age + MAX_AGE_GAP),
        F.expr("array(0L)"),
    )
    candidates = (
        people.join(similar_names, "nome")
        .withColumn("source_age", F.explode(ages))
        .join(profiles, ["source_name", "source_age"])
    )
    negatives = _negative_pairs(people.where("role = 'train'"), profiles).withColumn(
        "by_chance", F.lit(True)
    )
    return candidates.withColumn("by_chance", F.lit(False)).unionByName(negatives)


def _negative_pairs(people: DataFrame, profiles: DataFrame) -> DataFrame:
    """Sample non-matching pairs across all people and profiles.

    Both sides are ordered by hash and zipped by row number, cycling the shorter side as needed.
    """

    def number_by_hash(df: DataFrame, *key: str) -> WriteResult:
        numbered = number_rows(
            df.withColumn("draw", F.xxhash64(*key)), ["draw", *key], "place"
        )
        return stage(numbered.drop("draw"), "strangers")

    spark = people.sparkSession
    sides = run_concurrently(
        spark,
        lambda: number_by_hash(people, *PERSON_COLUMNS),
        lambda: number_by_hash(profiles, "profile"),
    )
    pairs = spark.range(max(side.count for side in sides))
    for side in sides:
        pairs = pairs.withColumn("place", F.col("id") % max(side.count, 1) + 1).join(
            side.rows, "place"
        )
    return pairs.where("profile <> true_profile").drop("id", "place")


def _with_match_features(
    pairs: DataFrame, feed_df: DataFrame, voyages: DataFrame
) -> DataFrame:
    """Add each pair's comparison levels, and select the profile's skipper who sailed the person's vessels most."""
    # Shared voyages provide the labels, so exclude them from the features to avoid label leakage.
    source_only = filter_new_rows(
        voyages, feed_df.select("idviagem").distinct(), "idviagem"
    )
    voyage_counts = aggregate(
        source_only, "profile", "vessel", "idcondutor", voyages=F.count("*")
    )
    top_skippers = keep_last(
        voyage_counts, ["profile", "vessel"], ["voyages", "idcondutor"]
    )
    pair_key = [*PERSON_COLUMNS, "profile"]
    pair_vessels = pairs.select(*pair_key).join(
        feed_df.select(*PERSON_COLUMNS, "vessel").distinct(), list(PERSON_COLUMNS)
    )
    vessel_matches = keep_last(
        join_lookup(pair_vessels, top_skippers, ["profile", "vessel"], "inner"),
        pair_key,
        ["voyages", "idcondutor"],
    )
    age_diff = F.expr("abs(expected_age - nullif(source_age, 0))")
    age_gap = (
        F.when(age_diff <= BIRTHDAY_GAP, 0)
        .when(age_diff <= MAX_AGE_GAP, 1)
        .when(age_diff.isNull(), 2)
    )
    return pairs.join(
        vessel_matches.select(*pair_key, "idcondutor"), pair_key, "left"
    ).withColumns(
        {
            "name_edits": F.expr("int(nome <> source_name)"),
            "age_gap": age_gap.otherwise(3),
            "certification_gap": F.expr(
                "CASE WHEN '' IN (certificacao, source_certification) THEN 1"
                " WHEN certificacao = source_certification THEN 0 ELSE 2 END"
            ),
            "vessel_gap": F.expr("int(idcondutor IS NULL)"),
            "idcondutor": F.coalesce("idcondutor", "profile"),
        }
    )


def learn_weights(pairs: DataFrame) -> dict[str, list[float]]:
    """Estimate the match weight, in log odds, of each comparison level of each feature.

    Name weights are the prior odds among real candidates; the others are likelihood ratios against chance agreement.
    """
    train_df = pairs.where("role = 'train'").withColumn(
        "is_true", F.expr("profile = true_profile")
    )
    unpivoted = train_df.unpivot(
        ["is_true", "by_chance"], list(MATCH_FEATURES), "kind", "level"
    )
    counts_df = (
        unpivoted.where("kind <> 'name_edits' OR NOT by_chance")
        .groupBy("kind", "is_true", "level")
        .count()
    )
    counts = Counter(
        {
            (feature, is_match, level): n
            for feature, is_match, level, n in counts_df.collect()
        }
    )
    weights = {}
    for feature, num_levels in MATCH_FEATURES.items():
        matches, non_matches = (
            [counts[feature, is_match, level] + 1 for level in range(num_levels)]
            for is_match in (True, False)
        )
        class_ratio = 1 if feature == "name_edits" else sum(non_matches) / sum(matches)
        weights[feature] = [
            math.log(m / u * class_ratio)
            for m, u in zip(matches, non_matches, strict=True)
        ]
    return weights


def link_skippers(
    records: DataFrame, source: TableReader
) -> tuple[DataFrame, dict[str, list[float]]]:
    """Link each person to their most probable operational skipper. Return the links and the learned weights."""
    spark = records.sparkSession
    feed_df, skippers = run_concurrently(
        spark,
        lambda: stage(_feed_skipper_records(records), "skipper-sightings").rows,
        lambda: stage(_profiled_skippers(source), "skipper-profiles").rows,
    )
    voyages = follow(
        source(VOYAGES),
        VOYAGE_SKIPPER_FK,
        {SKIPPERS: skippers}.get,
        "idcondutor",
        "profile",
        "source_age",
    )
    voyages = follow(
        voyages,
        VOYAGE_VESSEL_FK,
        source,
        how="left",
        vessel=_normalize_text("nomebarco"),
    )
    people = _label_people(feed_df, voyages)
    pairs = stage(
        _pairs(people, skippers.where("idcondutor = profile").drop("idcondutor")),
        "pairs",
    ).rows
    features_df = stage(
        _with_match_features(pairs, feed_df, voyages), "graded-pairs"
    ).rows
    weights = learn_weights(features_df)
    odds = F.exp(
        sum(
            F.lit(level_weights)[F.col(feature)]
            for feature, level_weights in weights.items()
        )
    )
    scored = project(
        features_df.where("NOT by_chance"),
        *PERSON_COLUMNS,
        *PROFILE_COLUMNS,
        "profile",
        "idcondutor",
        odds=odds,
    )
    best_match = keep_last(
        scored,
        PERSON_COLUMNS,
        ["odds", "profile"],
        all_odds=F.sum("odds"),
        candidates=F.count("*"),
    )
    probability = F.round(F.col("odds") / (1 + F.col("all_odds")), 6)
    is_match = probability >= MATCH_THRESHOLD
    links = project(
        people.join(best_match, list(PERSON_COLUMNS), "left"),
        *PERSON_COLUMNS,
        "records",
        candidates=F.coalesce("candidates", F.lit(0)),
        idcondutor=F.when(is_match, F.col("idcondutor")),
        source_name=F.when(is_match, F.col("source_name")),
        probability=probability,
        exact=" AND ".join(
            f"{left} <=> {right}"
            for left, right in zip(PERSON_COLUMNS, PROFILE_COLUMNS, strict=True)
        ),
        role="role",
        correct=F.when(is_match, F.col("profile") == F.col("true_profile")),
    )
    return links, weights


@job
def skipper_record_linkage(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return each feed skipper key with its most probable operational skipper, or null if unmatched.

    ``correct`` is set where shared voyages provide ground truth. The ``accuracy`` table reports precision and recall
    on the held-out skippers, along with the recall of exact matching alone.
    """
    ctx = Site(spark, place)
    links, weights = link_skippers(ctx.feed(VOYAGE_FEED), ctx.source)
    with ctx.output("skipper_record_linkage").change() as txn:
        txn.notes["weights"] = weights
        links = txn.replace("links", links).rows
        accuracy = aggregate(
            links.where("role = 'test'"),
            tested=F.count("*"),
            precision=safe_divide(F.count_if("correct"), F.count("correct")),
            recall=safe_divide(F.count_if("correct"), F.count("*")),
            exact_match_recall=safe_divide("count_if(correct AND exact)", F.count("*")),
        )
        log.info(
            "held-out accuracy: %s", txn.replace("accuracy", accuracy).rows.first()
        )
        return links
