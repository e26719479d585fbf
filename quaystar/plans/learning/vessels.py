"""Vessel size imputation and segmentation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import checkpoint, stage
from quaystar.functions.numbers import clamp, safe_divide
from quaystar.functions.text import fold
from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import VESSEL_SIZE_RANGE
from quaystar.model.operational import VESSELS
from quaystar.model.star import FACT, VESSEL_FK
from quaystar.operators.learning import assign_kmeans_cluster
from quaystar.operators.olap import rollup
from quaystar.operators.relational import aggregate, project
from quaystar.plans.learning.evaluation import write_predictions
from quaystar.site import Site

FOLDS = 5
MIN_LABELLED_VESSELS = 10
MIN_VESSELS_PER_LINE = 5

SEGMENTS = 5
SEGMENT_FEATURES = ("log_voyages", "mean_containers", "mean_hours")


@job
def impute_vessel_size(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return an out-of-fold prediction of each vessel's size from its type and capacity.

    Length grows as a power of capacity, so each type gets a log-log regression; rare or unknown types use the
    fleet-wide one. A single aggregation fits all folds, with each vessel used to train every fold except its own.
    """
    ctx = Site(spark, place)
    default_size = F.lit(sum(VESSEL_SIZE_RANGE) / 2)
    vessels = project(
        ctx.source(VESSELS),
        "idbarco",
        "tamanhobarco",
        tipo=fold("tipobarco"),
        log_size=F.log("tamanhobarco"),
        log_teu=F.log("capacidadeteu"),
        fold=F.pmod(F.hash("idbarco"), F.lit(FOLDS)),
    )
    other_folds = F.explode(F.array_remove(F.lit(list(range(FOLDS))), F.col("fold")))
    coefficients = F.expr(f"""struct(
            avg(log_size) AS level,
            regr_intercept(log_size, log_teu) AS intercept,
            if(regr_count(log_size, log_teu) >= {MIN_VESSELS_PER_LINE}, regr_slope(log_size, log_teu), NULL) AS slope
        )""")
    train_df = vessels.dropna(subset="log_size").withColumn("fold", other_folds)
    models = stage(
        rollup(train_df, ["tipo"], ["fold"], line=coefficients, vessels=F.count("*")),
        "size-lines",
        labelled=F.expr(f"coalesce(sum(if(depth = 0, vessels, 0)), 0) / {FOLDS - 1}"),
    )
    fleet_models = project(models.rows.where("depth = 0"), "fold", of_fleet="line")
    # Safe to broadcast: there is only one fleet-wide model per fold.
    joined = vessels.join(F.broadcast(fleet_models), "fold", "left").join(
        models.rows, ["fold", "tipo"], "left"
    )
    estimate = F.coalesce(
        F.exp(F.coalesce(_linear_prediction("line"), _linear_prediction("of_fleet"))),
        default_size,
    )
    if models.metrics["labelled"] < MIN_LABELLED_VESSELS:
        estimate = default_size
    predictions = project(
        joined,
        "idbarco",
        "tamanhobarco",
        predicted_size=F.round(clamp(estimate, *VESSEL_SIZE_RANGE), 2),
        imputed=F.isnull("log_size"),
    )
    with ctx.output("impute_vessel_size").change() as txn:
        actual_size = F.expr("if(imputed, NULL, tamanhobarco)")
        return write_predictions(
            txn, predictions, actual_size, "predicted_size", default_size
        )


def _linear_prediction(model_col: str) -> Column:
    return F.expr(
        f"coalesce({model_col}.intercept + {model_col}.slope * log_teu, {model_col}.level)"
    )


@job
def vessel_segments(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Cluster vessels into five segments by voyage count, mean container count and mean voyage duration.

    Also saves a table of segment sizes and feature means.
    """
    ctx = Site(spark, place)
    features_df = aggregate(
        ctx.star(FACT),
        F.col(VESSEL_FK.column).alias("idbarco"),
        log_voyages=F.log(F.count("*")),
        mean_containers=safe_divide(
            F.sum("num_contentores"), F.count("num_contentores")
        ),
        mean_hours=safe_divide(
            F.sum("duracao_viagem_horas"), F.count("duracao_viagem_horas")
        ),
    )
    vessels = checkpoint(features_df.fillna(0.0, list(SEGMENT_FEATURES)))
    vessels = vessels.withColumn(
        "segment", assign_kmeans_cluster(vessels, "idbarco", SEGMENT_FEATURES, SEGMENTS)
    )
    means = {feature: F.avg(feature) for feature in SEGMENT_FEATURES}
    ctx.save(
        "vessel_segments", aggregate(vessels, "segment", vessels=F.count("*"), **means)
    )
    return vessels
