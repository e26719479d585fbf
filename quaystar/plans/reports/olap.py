"""Standard OLAP views over the calendar, origin and fleet hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar.execution import stage
from quaystar.functions.numbers import safe_divide
from quaystar.jobs import DataLocation, job
from quaystar.model.spec import ForeignKey, TableReader
from quaystar.model.star import (
    ARRIVAL_FK,
    CALENDAR_LEVELS,
    D_DATE,
    D_SKIPPER,
    D_VESSEL,
    DEPARTURE_FK,
    FACT,
    MEASURES,
    ORIGIN_FK,
    ROUGH_SEA_STATES,
    SEA_STATES,
    SKIPPER_FK,
    STAR_TABLES,
    VESSEL_FK,
)
from quaystar.operators.olap import (
    crosstab,
    cube,
    dice,
    distinct_cube,
    distinct_rollup,
    rollup,
    top_n_per_group,
    denormalize_facts,
)
from quaystar.operators.ordered import rank_descending
from quaystar.operators.relational import (
    aggregate,
    fill_zero,
    follow,
    join_lookup,
    suits_hash_join,
)
from quaystar.plans.reports.measures import (
    TRAFFIC_MEASURES,
    mean_hours,
    rollup_aggregates,
    summarise,
    summarise_by_dimension,
)
from quaystar.site import Site

STAR_VIEW = "star_view"
WINTER_QUARTERS = (1, 4)
TOP_VOYAGES = 5


def _select_view_columns(df: DataFrame) -> DataFrame:
    df = df.withColumnsRenamed(
        {"partida_datacompleta": "partida_data", "chegada_datacompleta": "chegada_data"}
    )
    # Exclude the skipper's sex: for operational skippers it is randomly imputed, not observed.
    excluded_columns = {*FACT.columns, "condutor_sexo"}
    return df.select(
        FACT.key,
        *MEASURES,
        *[column for column in df.columns if column not in excluded_columns],
    )


@job
def star_view(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Join each fact to its vessel, company, skipper, origin and both dates, and register the ``star_view`` temp view.

    The returned DataFrame is optimized for a full scan. The temp view has the same rows but no join hint, so Spark can
    still broadcast a dimension that a query has filtered.
    """
    ctx = Site(spark, place)
    tables = {table: ctx.star(table) for table in STAR_TABLES}
    view = _select_view_columns(denormalize_facts(FACT, tables.get))
    view.createOrReplaceTempView(STAR_VIEW)
    if not (
        suits_hash_join(tables[D_SKIPPER].drop("sexo"))
        and suits_hash_join(tables[D_VESSEL])
    ):
        return view
    # Both joins shuffle the facts, so join the wider vessel dimension second. A hash join avoids sorting the widened facts.
    tables[D_VESSEL] = tables[D_VESSEL].hint("shuffle_hash")
    return _select_view_columns(
        denormalize_facts(FACT, tables.get, first=[SKIPPER_FK])
    ).select(view.columns)


@job
def time_rollup(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Roll up traffic from day to grand total, separately by departure and arrival date, in one fact table scan."""
    star = Site(spark, place).star
    date_roles_expr = f"stack(2, 'departure', {DEPARTURE_FK.column}, 'arrival', {ARRIVAL_FK.column}) AS (date_role, {D_DATE.key})"
    daily_totals = summarise(
        star(FACT).selectExpr("*", date_roles_expr), "date_role", D_DATE.key
    ).join(star(D_DATE), D_DATE.key)
    return rollup(
        daily_totals,
        CALENDAR_LEVELS,
        ["date_role"],
        **rollup_aggregates(*TRAFFIC_MEASURES, "teu"),
        mean_hours=mean_hours(),
    )


def vessels_by_origin(star: TableReader, *levels: str) -> DataFrame:
    """Count distinct ``vessels`` at each level of a hierarchy of origin attributes."""
    pairs = star(FACT).select(ORIGIN_FK.column, VESSEL_FK.column).distinct()
    # Each vessel now has at most one row per port. Set the partition count explicitly because AQE coalesces partitions
    # by byte size and would put too many of these narrow rows into one task's hash table.
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vessel_origins = follow(
        pairs.repartition(num_partitions, VESSEL_FK.column), ORIGIN_FK, star, *levels
    )
    return distinct_rollup(vessel_origins, levels, VESSEL_FK.column).withColumnRenamed(
        "members", "vessels"
    )


@job
def origin_rollup(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Roll up traffic and distinct vessels by origin city, country and grand total, with each group's share of its parent.

    Distinct vessels are counted separately from the sums, which would otherwise be shuffled once per vessel and level.
    """
    star = Site(spark, place).star
    levels = ("pais", "cidade")
    totals = rollup(
        summarise_by_dimension(star, ORIGIN_FK, *levels),
        levels,
        **rollup_aggregates(*TRAFFIC_MEASURES),
    )
    rollup_df = join_lookup(
        totals, vessels_by_origin(star, *levels), ["depth", *levels], nulls_match=True
    )
    parent_window = Window.partitionBy(
        "depth", F.when(F.col("depth") == 2, F.col("pais"))
    )
    share = safe_divide("voyages", F.sum("voyages").over(parent_window))
    return rollup_df.withColumn("share_of_parent", F.when(F.col("depth") > 0, share))


@job
def fleet_rollup(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Roll up traffic and capacity utilization by vessel, company and grand total, ranked by revenue within each parent."""
    vessel_totals = summarise_by_dimension(
        Site(spark, place).star, VESSEL_FK, "idbarco", "nomeempresa"
    )
    rollup_df = rollup(
        vessel_totals,
        ["nomeempresa", "idbarco"],
        **rollup_aggregates(*TRAFFIC_MEASURES, "teu"),
    )
    rollup_df = rollup_df.withColumn(
        "containers_per_teu", safe_divide("containers", "teu")
    )
    with_parent = rollup_df.withColumn(
        "parent", F.when(F.col("depth") == 2, F.col("nomeempresa"))
    )
    ranked = rank_descending(
        with_parent, ["depth", "parent"], "revenue_eur", "revenue_rank"
    )
    return ranked.select(*rollup_df.columns, "revenue_rank")


def aggregate_traffic(
    star: TableReader, date_fk: ForeignKey, *periods: str
) -> DataFrame:
    """Aggregate measures by period of the given date role, origin country, sea state and vessel, and add the vessel type."""
    facts = follow(follow(star(FACT), date_fk, star, *periods), ORIGIN_FK, star, "pais")
    return follow(
        summarise(facts, *periods, "pais", "estado_mar", VESSEL_FK.column),
        VESSEL_FK,
        star,
        "tipo",
    )


@job
def slice_dice(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Aggregate rough-sea arrivals in the winter quarters by year, origin country and vessel type."""
    return dice(
        aggregate_traffic(Site(spark, place).star, ARRIVAL_FK, "ano", "trimestre"),
        members={"estado_mar": ROUGH_SEA_STATES, "trimestre": WINTER_QUARTERS},
        by=["ano", "pais", "tipo"],
        **rollup_aggregates(*TRAFFIC_MEASURES),
        mean_hours=mean_hours(),
    )


@job
def measure_cube(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Compute all 16 grouping sets of departure year, origin country, vessel type and sea state, and save them as a table."""
    ctx = Site(spark, place)
    dimensions = ["ano", "pais", "tipo", "estado_mar"]
    traffic_aggs = rollup_aggregates(*TRAFFIC_MEASURES)
    staged = stage(
        aggregate_traffic(ctx.star, DEPARTURE_FK, "ano").select(
            *dimensions, VESSEL_FK.column, *TRAFFIC_MEASURES
        ),
        "cells",
    )
    totals = cube(
        aggregate(staged.rows, *dimensions, **traffic_aggs), dimensions, **traffic_aggs
    )
    vessel_counts = distinct_cube(
        staged.rows, dimensions, VESSEL_FK.column, fixed=["tipo"]
    )
    cube_df = join_lookup(
        totals, vessel_counts, ["rolled_up", *dimensions], nulls_match=True
    )
    return ctx.save("measure_cube", cube_df.withColumnRenamed("members", "vessels"))


def pivot_by_sea_state(star: TableReader, *measures: str) -> DataFrame:
    """Return one row per departure year and ``measure``, pivoted into ``sea_1`` to ``sea_5`` and ``sea_unknown``."""
    daily_totals = summarise_by_dimension(
        star, DEPARTURE_FK, "ano", also_by=("estado_mar",)
    )
    unpivoted = daily_totals.unpivot(
        ["ano", "estado_mar"], list(measures), "measure", "amount"
    )
    pivot_columns = {state: f"sea_{state}" for state in SEA_STATES}
    amount_sum = F.sum("amount").cast(unpivoted.schema["amount"].dataType)
    pivoted = crosstab(
        unpivoted,
        ["ano", "measure"],
        "estado_mar",
        pivot_columns,
        "sea_unknown",
        amount_sum,
    )
    return fill_zero(pivoted, pivoted.columns[2:])


@job
def pivot_revenue_by_sea_state(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return revenue by departure year, with one column per sea state and a yearly total."""
    pivoted = pivot_by_sea_state(Site(spark, place).star, "revenue_eur").drop("measure")
    return pivoted.withColumn(
        "total_eur", F.expr(" + ".join(pivoted.columns[1:])).cast("decimal(22,2)")
    )


@job
def pivot_measures(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Pivot voyages, containers and capacity by sea state, with one row per departure year and measure."""
    return pivot_by_sea_state(Site(spark, place).star, "voyages", "containers", "teu")


@job
def drill_through_top_voyages(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return the top five voyages by revenue for each arrival year and origin country."""
    star = Site(spark, place).star
    facts = follow(
        star(FACT).where("receita_taxas_eur IS NOT NULL"),
        ARRIVAL_FK,
        star,
        "ano",
        data_chegada="datacompleta",
    )
    facts = follow(facts, ORIGIN_FK, star, "pais", "cidade")
    top_voyages = top_n_per_group(
        facts,
        ["ano", "pais"],
        [F.desc("receita_taxas_eur"), F.asc(FACT.key)],
        TOP_VOYAGES,
    )
    return follow(top_voyages, VESSEL_FK, star, how="left", nomebarco="nome").select(
        "ano",
        "pais",
        "position",
        FACT.key,
        "receita_taxas_eur",
        "cidade",
        "data_chegada",
        "nomebarco",
    )
