"""Voyage-level models. Predictive models are tested on the latest year and trained on earlier years."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import stage
from quaystar.functions.numbers import clamp, safe_divide
from quaystar.functions.text import fold
from quaystar.jobs import DataLocation, job
from quaystar.model.spec import TableReader
from quaystar.model.star import DEPARTURE_FK, FACT, ORIGIN_FK, SEA_STATES, VESSEL_FK
from quaystar.operators.learning import least_squares
from quaystar.operators.relational import aggregate, follow, join_lookup, project
from quaystar.plans.learning.evaluation import fit_save_and_score, write_predictions
from quaystar.site import Site

FEE_FEATURES = ("num_contentores", "peso_total_contentores_kg", "teu_total")

# A fee is anomalous if its absolute residual exceeds both this multiple of the RMSE and one cent.
ANOMALY_ERROR_MULTIPLIER = 3
ANOMALY_FLOOR_EUR = 0.01


def _facts_with_attributes(star: TableReader) -> DataFrame:
    with_dates = follow(star(FACT), DEPARTURE_FK, star, "ano", "mes")
    return follow(with_dates, VESSEL_FK, star, how="left", tipo=fold("tipo"))


def _categorical_features(**expressions: str) -> dict[str, Column]:
    """Build categorical features from SQL expressions, treating null as its own category.

    Each feature is emitted twice, so categories with a hash collision in one copy are distinguished by the other.
    """
    columns = {
        name: F.expr(f"coalesce(string({expr}), '?')")
        for name, expr in expressions.items()
    }
    return {
        f"{name}_{copy}": column for name, column in columns.items() for copy in (1, 2)
    }


@job
def predict_voyage_duration(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Predict the latest year's voyage durations in hours, with the fleet's average speed as the baseline.

    Vessel type and sea state have a multiplicative effect on travel time, so the model is linear in log space. The
    month is used as a proxy where the sea state is unknown.
    """
    ctx = Site(spark, place)
    features = {
        "log_km": F.expr("ln(distancia_km / 1000)"),
        "short_trip": F.expr("100 / (100 + double(distancia_km))"),
        **_categorical_features(
            type="tipo", sea="coalesce(string(estado_mar), concat('month ', mes))"
        ),
    }
    valid_df = _facts_with_attributes(ctx.star).where(
        "duracao_viagem_horas > 0 AND distancia_km > 0"
    )
    labels = {
        "actual_hours": F.col("duracao_viagem_horas"),
        "log_hours": F.log("duracao_viagem_horas"),
    }
    facts = stage(
        project(valid_df, FACT.key, "ano", "distancia_km", **labels, **features),
        "durations",
        latest=F.max("ano"),
    )
    is_test = F.col("ano") == F.lit(facts.metrics["latest"])
    train_df = facts.rows.where(~is_test)
    hours_per_km = train_df.agg(
        safe_divide(F.sum("actual_hours"), F.sum("distancia_km"))
    ).scalar()
    with ctx.output("predict_voyage_duration").change() as txn:
        predictions = project(
            fit_save_and_score(
                txn,
                train_df,
                facts.rows.where(is_test),
                "log_hours",
                features,
                slots=256,
            ),
            FACT.key,
            "actual_hours",
            baseline_hours=F.col("distancia_km") * hours_per_km,
            predicted_hours=F.round(F.exp(clamp(F.col("prediction"), -20, 20)), 2),
        )
        return write_predictions(
            txn,
            predictions,
            F.col("actual_hours"),
            "predicted_hours",
            F.col("baseline_hours"),
        )


@job
def impute_sea_state(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Predict the sea state for voyages missing one (``fill``) and for the latest labelled year (``test``).

    The features are month, origin, speed and vessel type. Most voyages without a sea state also lack a
    distance, which is imputed with the mean distance for their origin.
    """
    ctx = Site(spark, place)
    with_distance = ctx.star(FACT).where("distancia_km > 0")
    mean_distances = aggregate(
        with_distance, ORIGIN_FK.column, usual_km=F.avg("distancia_km")
    )
    speed = safe_divide(
        "if(distancia_km > 0, distancia_km, usual_km)", "duracao_viagem_horas"
    )
    enriched = join_lookup(
        _facts_with_attributes(ctx.star), mean_distances, [ORIGIN_FK.column]
    )
    features = {
        "log_speed": F.col("log_speed"),
        **_categorical_features(
            month="mes",
            origin=ORIGIN_FK.column,
            type="nvl2(log_speed, tipo, 'speed unknown')",
        ),
    }
    facts = stage(
        project(
            enriched.withColumn("log_speed", clamp(F.log(speed / 20), -2, 2)),
            FACT.key,
            "ano",
            "estado_mar",
            label=F.when(F.col("estado_mar").isin(*SEA_STATES), F.col("estado_mar")),
            **features,
        ),
        "sea-states",
        latest=F.expr("max(nvl2(label, ano, NULL))"),
    )
    split = F.when(F.isnull("label"), "fill").when(
        F.col("ano") == F.lit(facts.metrics["latest"]), "test"
    )
    train_df = facts.rows.where(split.isNull())
    score_df = facts.rows.withColumn("role", split).dropna(subset="role")
    with ctx.output("impute_sea_state").change() as txn:
        predictions = project(
            fit_save_and_score(txn, train_df, score_df, "label", features, slots=512),
            FACT.key,
            "role",
            "estado_mar",
            predicted_state=F.round(
                clamp(F.col("prediction"), min(SEA_STATES), max(SEA_STATES))
            ).cast("int"),
        )
        actual_state = F.expr("if(role = 'test', estado_mar, NULL)")
        return write_predictions(
            txn,
            predictions,
            actual_state,
            "predicted_state",
            F.lit(_median_sea_state(train_df)),
        )


def _median_sea_state(train_df: DataFrame) -> int | None:
    counts = dict(sorted(train_df.groupBy("label").count().collect()))
    cumulative_counts = zip(counts, accumulate(counts.values()), strict=True)
    return next(
        (
            state
            for state, cumulative in cumulative_counts
            if 2 * cumulative >= sum(counts.values())
        ),
        None,
    )


@job
def fee_anomalies(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Classify each voyage's fees as ``high``, ``low`` or ``normal`` against a regression on cargo and capacity."""
    facts = (
        Site(spark, place)
        .star(FACT)
        .dropna(subset=["receita_taxas_eur", *FEE_FEATURES])
    )
    expected = least_squares(facts, "receita_taxas_eur", FEE_FEATURES)
    fitted = project(facts, FACT.key, "receita_taxas_eur", expected_eur=expected)
    residual = F.col("receita_taxas_eur") - F.col("expected_eur")
    rmse = fitted.agg(F.sqrt(F.avg(residual * residual))).first()[0] or 0.0
    threshold = max(ANOMALY_ERROR_MULTIPLIER * rmse, ANOMALY_FLOOR_EUR)
    anomaly_label = (
        F.when(residual > threshold, "high")
        .when(residual < -threshold, "low")
        .otherwise("normal")
    )
    return fitted.withColumn("verdict", anomaly_label)
