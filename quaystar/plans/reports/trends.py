"""Traffic time series. Windows run over one row per day or month, so their size is bounded by the date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar.execution import checkpoint
from quaystar.functions.dates import month_index
from quaystar.functions.numbers import safe_divide
from quaystar.jobs import DataLocation, job
from quaystar.model.star import ARRIVAL_FK, DEPARTURE_FK, FACT, ORIGIN_FK
from quaystar.operators.olap import fill_periods
from quaystar.operators.relational import aggregate, follow, project
from quaystar.plans.reports.measures import summarise
from quaystar.site import Site

ROLLING_DAYS = 30
_CURRENCY_TYPE = "decimal(22,2)"


@job
def revenue_period_comparison(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Return monthly revenue by origin country, with previous-month, previous-year and year-to-date values."""
    star = Site(spark, place).star
    facts = follow(
        follow(star(FACT), ARRIVAL_FK, star, "ano", "mes"), ORIGIN_FK, star, "pais"
    )
    month_window = Window.partitionBy("pais").orderBy(month_index("ano", "mes"))
    comparison = project(
        summarise(facts, "pais", "ano", "mes"),
        "pais",
        "ano",
        "mes",
        "revenue_eur",
        previous_month_eur=F.max("revenue_eur").over(month_window.rangeBetween(-1, -1)),
        previous_year_eur=F.max("revenue_eur").over(
            month_window.rangeBetween(-12, -12)
        ),
        year_to_date_eur=F.sum("revenue_eur")
        .over(Window.partitionBy("pais", "ano").orderBy("mes"))
        .cast(_CURRENCY_TYPE),
    )
    return comparison.withColumn(
        "year_on_year", safe_divide("revenue_eur", "previous_year_eur")
    )


@job
def daily_port_snapshot(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Save a daily snapshot table of departures, arrivals, voyages and containers at sea, and rolling revenue.

    Each voyage contributes only to its departure and arrival dates; the at-sea counts are running totals of those movements.
    """
    ctx = Site(spark, place)
    intervals = summarise(ctx.star(FACT), DEPARTURE_FK.column, ARRIVAL_FK.column)
    intervals = follow(intervals, DEPARTURE_FK, ctx.star, departed="datacompleta")
    intervals = follow(intervals, ARRIVAL_FK, ctx.star, arrived="datacompleta").where(
        "arrived >= departed"
    )
    daily_movements = aggregate(
        intervals.selectExpr(
            "*", "stack(2, departed, 1, arrived, -1) AS (snapshot_date, sign)"
        ),
        "snapshot_date",
        departures="sum(if(sign > 0, voyages, 0))",
        arrivals="sum(if(sign < 0, voyages, 0))",
        net_containers="sum(sign * containers)",
        revenue=F.expr("sum(if(sign < 0, revenue_eur, 0))").cast(_CURRENCY_TYPE),
    )
    date_window = Window.orderBy("snapshot_date")
    snapshot = project(
        fill_periods(checkpoint(daily_movements), "snapshot_date"),
        "snapshot_date",
        "departures",
        "arrivals",
        at_sea=F.sum(F.col("departures") - F.col("arrivals")).over(date_window),
        containers_at_sea=F.sum("net_containers").over(date_window),
        revenue_eur="revenue",
        revenue_30_days_eur=F.sum("revenue")
        .over(date_window.rowsBetween(1 - ROLLING_DAYS, 0))
        .cast(_CURRENCY_TYPE),
    )
    return ctx.save("daily_port_snapshot", snapshot)
