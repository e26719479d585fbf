"""Low-cost approximate reports with known error, using mergeable sketches and weighted sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.functions.dates import elapsed_hours
from quaystar.functions.numbers import safe_divide
from quaystar.jobs import DataLocation, job
from quaystar.model.operational import VOYAGE_FK, CONTAINERS, FEES, ORIGIN_PORT_FK
from quaystar.model.star import ARRIVAL_FK, DEPARTURE_FK, FACT, SKIPPER_FK, VESSEL_FK
from quaystar.operators.olap import rollup
from quaystar.operators.relational import aggregate, follow, project, union_all
from quaystar.operators.sampling import stratified_sample
from quaystar.operators.sketches import SKETCH_BITS, partial_sketches
from quaystar.plans.staging.extract import completed_voyages
from quaystar.site import Site

# Maximum rank error of a quantile estimate, as a fraction of the group's value count.
QUANTILE_ERROR = 0.001
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

SAMPLE_ONE_IN = 20
MIN_STRATUM_SAMPLE = 10


@job
def approx_active_fleet(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Estimate distinct vessels and skippers by arrival month, quarter, year and overall.

    One pair of HLL sketches is saved per month. Higher rollup levels are computed by merging only those sketches.
    """
    ctx = Site(spark, place)
    levels = ["ano", "trimestre", "mes"]
    member_keys = {"vessels": VESSEL_FK.column, "skippers": SKIPPER_FK.column}
    sketches = {
        name: F.hll_sketch_agg(key, SKETCH_BITS) for name, key in member_keys.items()
    }
    arrivals = follow(ctx.star(FACT), ARRIVAL_FK, ctx.star, *levels)
    partials = partial_sketches(arrivals, *levels, voyages="count(*)", **sketches)
    monthly_sketches = aggregate(
        partials,
        *levels,
        voyages="sum(voyages)",
        **{name: F.hll_union_agg(name) for name in member_keys},
    )
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name)) for name in member_keys
    }
    return rollup(
        ctx.save("approx_active_fleet", monthly_sketches),
        levels,
        voyages=F.sum("voyages"),
        **estimates,
    )


@job
def approx_load_quantiles(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of container weight, fee and duration per origin country."""
    ctx = Site(spark, place)
    voyages = follow(
        completed_voyages(ctx.source, ctx.settings), ORIGIN_PORT_FK, ctx.source, "pais"
    )
    durations = voyages.withColumn("hours", elapsed_hours("datapartida", "datachegada"))
    origins = project(voyages, "pais", **{VOYAGE_FK.column: "idviagem"})

    def estimate_quantiles(df: DataFrame, measure: str, column: str) -> DataFrame:
        value = F.col(column).cast("double")
        percentiles = F.percentile_approx(
            value, list(QUANTILES.values()), round(1 / QUANTILE_ERROR)
        )
        per_country = aggregate(
            df.dropna(subset=column),
            "pais",
            value_count="count(*)",
            estimates=percentiles,
        )
        estimates = {
            name: f"estimates[{index}]" for index, name in enumerate(QUANTILES)
        }
        return project(
            per_country,
            "pais",
            measure=F.lit(measure),
            value_count="value_count",
            **estimates,
        )

    return union_all(
        [
            estimate_quantiles(
                ctx.source(CONTAINERS).join(origins, VOYAGE_FK.column),
                "container_kg",
                "pesocontentor",
            ),
            estimate_quantiles(
                ctx.source(FEES).join(origins, VOYAGE_FK.column), "fee_eur", "valor"
            ),
            estimate_quantiles(durations, "duration_hours", "hours"),
        ]
    )


@job
def stratified_fact_sample(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Save a deterministic, weighted 5% sample of the facts, stratified by year and sea state.

    Each stratum contributes at least ten rows, or all of its rows if it has fewer.
    """
    ctx = Site(spark, place)
    columns = (FACT.key, "ano", "estado_mar", "receita_taxas_eur")

    def compute_sample_size(stratum_size: Column) -> Column:
        return F.least(
            stratum_size,
            F.greatest(F.ceil(stratum_size / SAMPLE_ONE_IN), F.lit(MIN_STRATUM_SAMPLE)),
        )

    facts = follow(ctx.star(FACT), DEPARTURE_FK, ctx.star, "ano").select(*columns)
    sampled_facts = stratified_sample(
        facts, ["ano", "estado_mar"], FACT.key, compute_sample_size
    )
    weighted_sample = project(
        sampled_facts,
        *columns,
        stratum_voyages="stratum_size",
        weight=safe_divide("stratum_size", "sample_size"),
    )
    return ctx.save("stratified_fact_sample", weighted_sample)
