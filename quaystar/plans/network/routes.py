"""Port network analysis. Reads the operational tables because the star schema covers only one destination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import run_concurrently, checkpoint
from quaystar.functions.dates import elapsed_seconds
from quaystar.functions.numbers import safe_divide
from quaystar.jobs import DataLocation, job
from quaystar.model.operational import ORIGIN_PORT_FK, PORTS, DESTINATION_PORT_FK
from quaystar.model.spec import TableReader
from quaystar.operators.graph import shortest_distances, page_rank
from quaystar.operators.relational import aggregate, follow, project
from quaystar.plans.reports.measures import fact_aggregates
from quaystar.plans.staging.extract import completed_voyages, is_home_port, with_totals
from quaystar.site import Site


def aggregate_routes(
    voyages: DataFrame, source: TableReader, /, **measures: Column
) -> DataFrame:
    """Aggregate measures for each directed (``source``, ``target``) pair of known ports."""
    routes = aggregate(
        voyages, ORIGIN_PORT_FK.column, DESTINATION_PORT_FK.column, **measures
    )
    valid_routes = follow(
        follow(routes, ORIGIN_PORT_FK, source), DESTINATION_PORT_FK, source
    )
    return project(
        valid_routes,
        source=ORIGIN_PORT_FK.column,
        target=DESTINATION_PORT_FK.column,
        **{name: name for name in measures},
    )


def mean_hours() -> Column:
    """Return the mean voyage duration in fractional hours, ignoring null and non-positive durations."""
    seconds = elapsed_seconds("datapartida", "datachegada")
    positive_seconds = F.when(seconds > 0, seconds)
    return safe_divide(F.sum(positive_seconds), F.count(positive_seconds) * 3600)


@job
def route_traffic(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return completed voyage count, containers, weight, fees and mean hours for each origin-destination pair."""
    ctx = Site(spark, place)
    voyages = with_totals(completed_voyages(ctx.source, ctx.settings), ctx.source)
    measures = fact_aggregates("voyages", "containers", "weight_kg", "revenue_eur")
    traffic = aggregate_routes(voyages, ctx.source, **measures, mean_hours=mean_hours())
    return traffic.withColumnsRenamed({"source": "id_origem", "target": "id_destino"})


@job
def fastest_route_home(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return each port's minimum hours and fewest legs to the home port over observed routes, if reachable."""
    ctx = Site(spark, place)
    routes = aggregate_routes(
        completed_voyages(ctx.source, ctx.settings), ctx.source, weight=mean_hours()
    )
    edges = checkpoint(routes.where("source <> target AND weight IS NOT NULL"))
    ports = project(ctx.source(PORTS), "cidade", node=PORTS.key)
    is_home = is_home_port("cidade", ctx.settings)
    hours, fewest_legs = run_concurrently(
        spark,
        lambda: shortest_distances(ports, is_home, edges).toDF(PORTS.key, "hours"),
        lambda: shortest_distances(
            ports, is_home, edges.withColumn("weight", F.lit(1.0))
        ).toDF(PORTS.key, "legs"),
    )
    return project(
        hours.join(fewest_legs, PORTS.key),
        PORTS.key,
        "hours",
        fewest_legs=F.col("legs").cast("int"),
    )


@job
def port_importance(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return each port's departures, arrivals and PageRank in the graph of completed voyages between ports."""
    ctx = Site(spark, place)
    edges = aggregate_routes(
        completed_voyages(ctx.source, ctx.settings), ctx.source, weight=F.count("*")
    )
    return page_rank(edges.where("source <> target")).toDF(
        PORTS.key, "departures", "arrivals", "score"
    )
