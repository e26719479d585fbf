"""Reports on vessel and skipper activity at the port."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar.execution import checkpoint, checkpoint_with_metrics
from quaystar.functions.numbers import safe_divide
from quaystar.functions.text import fold
from quaystar.jobs import DataLocation, job
from quaystar.model.star import ARRIVAL_FK, FACT, SKIPPER_FK, VESSEL_FK
from quaystar.operators.ordered import (
    compute_median_bounds,
    with_ordered_windows,
    running_sum,
    total,
)
from quaystar.operators.relational import aggregate, follow, join_lookup, project
from quaystar.plans.reports.measures import (
    TRAFFIC_MEASURES,
    rollup_aggregates,
    summarise,
    summarise_by_dimension,
)
from quaystar.site import Site

# A vessel gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked vessels.
ABC_PERCENTAGES = {"A": 80, "B": 95, "C": 100}
AGE_BAND_YEARS = 10


@job
def vessel_revenue_pareto(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Rank vessels with positive revenue and assign ABC classes by cumulative revenue share."""
    vessels = summarise(
        Site(spark, place).star(FACT), F.col(VESSEL_FK.column).alias("idbarco")
    )
    vessels_with_revenue = vessels.where("revenue_eur > 0").selectExpr(
        "idbarco", "voyages", "revenue_eur", "-revenue_eur AS loss"
    )
    revenue = F.col("revenue_eur")
    ranked = with_ordered_windows(
        vessels_with_revenue,
        [],
        ["loss", "idbarco"],
        position=running_sum(F.lit(1)),
        so_far=running_sum(revenue),
        overall=total(revenue),
    )
    preceding_revenue = (F.col("so_far") - revenue).cast("decimal(26,2)")
    total_revenue = F.col("overall").cast("decimal(26,2)")
    return project(
        ranked,
        "idbarco",
        "voyages",
        "revenue_eur",
        "position",
        cumulative_share=safe_divide("so_far", "overall"),
        abc_class=F.coalesce(
            *[
                F.when(preceding_revenue * 100 < total_revenue * threshold, name)
                for name, threshold in ABC_PERCENTAGES.items()
            ]
        ),
    )


@job
def sea_state_speed(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Report speed, median duration and speed relative to the type average, per vessel type and sea state."""
    read_star = Site(spark, place).star
    voyages = read_star(FACT).where(
        "estado_mar IS NOT NULL AND distancia_km > 0 AND duracao_viagem_horas > 0"
    )
    group_keys = ["tipo", "estado_mar"]
    duration_column = "duracao_viagem_horas"
    per_vessel = aggregate(
        voyages,
        VESSEL_FK.column,
        "estado_mar",
        duration_column,
        voyages="count(*)",
        km="sum(distancia_km)",
    )
    with_vessel_type = follow(per_vessel, VESSEL_FK, read_star, tipo=fold("tipo"))
    durations = checkpoint(
        aggregate(
            with_vessel_type,
            *group_keys,
            duration_column,
            voyages="sum(voyages)",
            km="sum(km)",
        )
    )
    totals = aggregate(
        durations,
        *group_keys,
        voyages="sum(voyages)",
        km="sum(km)",
        hours=f"sum(voyages * {duration_column})",
    )
    medians = compute_median_bounds(durations, group_keys, duration_column, "voyages")
    type_window = Window.partitionBy("tipo")
    return project(
        join_lookup(totals, medians, group_keys, nulls_match=True),
        *group_keys,
        "voyages",
        kmh=safe_divide("km", "hours"),
        median_hours=(F.col("lower_middle") + F.col("upper_middle")).cast("double") / 2,
        relative_speed=safe_divide("km", "hours")
        / safe_divide(F.sum("km").over(type_window), F.sum("hours").over(type_window)),
    )


@job
def skipper_profile_report(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Report skipper counts, traffic and the share of rough-sea voyages by certification and ten-year age band."""
    skippers = summarise_by_dimension(
        Site(spark, place).star, SKIPPER_FK, "certificacao", "idade"
    )
    age = F.col("idade")
    return aggregate(
        skippers,
        "certificacao",
        F.when(age > 0, age - age % AGE_BAND_YEARS).alias("age_band"),
        skippers=F.count("*"),
        **rollup_aggregates(*TRAFFIC_MEASURES),
        rough_share=safe_divide(F.sum("rough_voyages"), F.sum("enriched_voyages")),
    )


@job
def vessel_return_intervals(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Report each vessel's port call count, median and maximum gap between calls, and days since its last call.

    Calls are deduplicated per vessel and day, so the number of calendar days bounds each window partition.
    """
    read_star = Site(spark, place).star
    arrivals = follow(read_star(FACT), ARRIVAL_FK, read_star, day="datacompleta")
    port_calls = project(arrivals, "day", idbarco=VESSEL_FK.column).distinct()
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("idbarco").orderBy("day"))
    )
    vessels, metrics = checkpoint_with_metrics(
        aggregate(
            port_calls.withColumn("gap", gap_days),
            "idbarco",
            calls=F.count("*"),
            first_call=F.min("day"),
            last_call=F.max("day"),
            median_gap_days=F.median("gap"),
            max_gap_days=F.max("gap"),
        ),
        latest=F.max(F.unix_date("last_call")),
    )
    return vessels.withColumn(
        "days_absent", F.lit(metrics["latest"]) - F.unix_date("last_call")
    )


@job
def vessel_cohort_retention(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Report quarterly retention and revenue for vessel cohorts, defined by quarter of first arrival."""
    read_star = Site(spark, place).star
    arrivals = follow(
        read_star(FACT),
        ARRIVAL_FK,
        read_star,
        quarter=F.expr("ano * 4 + trimestre - 1"),
    )
    quarterly_activity = summarise(arrivals, VESSEL_FK.column, "quarter")
    cohorts = aggregate(
        quarterly_activity.withColumn(
            "cohort", F.min("quarter").over(Window.partitionBy(VESSEL_FK.column))
        ),
        "cohort",
        "quarter",
        active_vessels=F.count("*"),
        **rollup_aggregates("revenue_eur"),
    ).withColumn(
        "cohort_vessels", F.max("active_vessels").over(Window.partitionBy("cohort"))
    )
    return cohorts.selectExpr(
        "int(cohort DIV 4) AS cohort_ano",
        "cohort % 4 + 1 AS cohort_trimestre",
        "quarter - cohort AS quarters_since",
        "cohort_vessels",
        "active_vessels",
        "active_vessels / cohort_vessels AS retention",
        "revenue_eur",
    )
