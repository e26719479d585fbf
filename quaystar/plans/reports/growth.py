"""Capacity planning: historical and forecast warehouse growth, by departure date.

Each job scans the fact table once. Later steps operate on one row per year or month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar.execution import checkpoint
from quaystar.functions.dates import month_index
from quaystar.functions.numbers import safe_divide
from quaystar.jobs import DataLocation, job
from quaystar.model.spec import TableReader
from quaystar.model.star import DEPARTURE_FK, FACT, ORIGIN_FK, SKIPPER_FK, VESSEL_FK
from quaystar.operators.olap import fill_periods
from quaystar.operators.relational import aggregate, follow, project
from quaystar.plans.reports.measures import summarise, summarise_by_dimension
from quaystar.site import Site

# The planning horizon and the assumed size of a stored fact row.
HORIZON_YEARS = 5
FACT_BYTES = 100

# Fitting seasonality requires at least two observations of each calendar month.
MIN_SEASONAL_MONTHS = 24


def estimate_storage_mb(row_count: Column, bytes_per_row: int = FACT_BYTES) -> Column:
    """Estimate the storage for ``row_count`` facts in MiB (1,048,576 bytes)."""
    return row_count.cast("double") * bytes_per_row / 2**20


def summarise_history(read_star: TableReader) -> DataFrame:
    """Return one row with the fact count, first and last year, and number of years spanned (at least 1)."""
    daily_totals = follow(
        summarise(read_star(FACT), DEPARTURE_FK.column),
        DEPARTURE_FK,
        read_star,
        "ano",
        how="left",
    )
    return aggregate(
        daily_totals,
        total_voyages=F.coalesce(F.sum("voyages"), F.lit(0)),
        first_year=F.min("ano"),
        last_year=F.max("ano"),
        history_years=F.coalesce(F.max("ano") - F.min("ano") + 1, F.lit(1)),
    )


def flat_forecast(
    read_star: TableReader, years: int = HORIZON_YEARS, bytes_per_row: int = FACT_BYTES
) -> DataFrame:
    """Extend :func:`summarise_history` with the row and storage growth over ``years`` at the average annual rate."""
    annual_rate = safe_divide("total_voyages", "history_years")
    return summarise_history(read_star).withColumns(
        {
            "voyages_per_year": annual_rate,
            f"voyages_{years}_years": annual_rate * years,
            f"mb_{years}_years": estimate_storage_mb(
                annual_rate * years, bytes_per_row
            ),
        }
    )


def _count_voyages_by_period(read_star: TableReader, period: Column) -> DataFrame:
    """Count voyages in each ``period`` from the first to the last, including empty periods."""
    daily_totals = summarise_by_dimension(read_star, DEPARTURE_FK, "ano", "mes")
    return fill_periods(
        checkpoint(
            aggregate(daily_totals, period.alias("period"), voyages=F.sum("voyages"))
        ),
        "period",
    )


@job
def growth_forecast(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Forecast five years of fact table growth in rows and MiB at the historical average annual rate."""
    return flat_forecast(Site(spark, place).star)


@job
def forecast_backtest(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Backtest the flat forecast as of each past year end against actual voyage counts."""
    year_window = Window.orderBy("period")
    forecasts = project(
        _count_voyages_by_period(Site(spark, place).star, F.col("ano")),
        as_of_year="period",
        predicted_voyages=F.avg("voyages").over(year_window),
        later=F.collect_list(F.struct("period", "voyages")).over(
            year_window.rowsBetween(1, HORIZON_YEARS)
        ),
    )
    return project(
        forecasts.select("*", F.inline("later").alias("target_year", "actual_voyages")),
        "as_of_year",
        "target_year",
        "predicted_voyages",
        "actual_voyages",
        predicted_to_actual=safe_divide("predicted_voyages", "actual_voyages"),
    )


@job
def warehouse_growth_by_year(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Report each year's fact count, cumulative fact table size and counts of newly referenced dimension members."""
    read_star = Site(spark, place).star
    dimension_fks = {
        "new_vessels": VESSEL_FK,
        "new_skippers": SKIPPER_FK,
        "new_locations": ORIGIN_FK,
    }
    member_references = follow(read_star(FACT), DEPARTURE_FK, read_star, "ano").select(
        "ano",
        F.posexplode(F.array(*[fk.column for fk in dimension_fks.values()])).alias(
            "kind", "member"
        ),
    )
    member_years = aggregate(
        member_references, "kind", "member", "ano", voyages=F.count("*")
    ).withColumn(
        "is_new",
        F.col("ano") == F.min("ano").over(Window.partitionBy("kind", "member")),
    )
    yearly_counts = aggregate(
        member_years,
        "ano",
        voyages="sum(if(kind = 0, voyages, 0))",
        **{
            name: F.expr(f"count_if(is_new AND kind = {index})")
            for index, name in enumerate(dimension_fks)
        },
    )
    cumulative_voyages = F.sum("voyages").over(Window.orderBy("ano"))
    return fill_periods(checkpoint(yearly_counts), "ano").select(
        "ano",
        "voyages",
        cumulative_voyages.alias("total_voyages"),
        estimate_storage_mb(cumulative_voyages).alias("total_mb"),
        *dimension_fks,
    )


@job
def seasonal_growth_forecast(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Forecast 60 months of fact table growth using a least-squares trend with one intercept per calendar month.

    The shared slope is the pooled within-season slope, and each season's regression line passes through
    its own means. With less than two years of history, the forecast falls back to the historical mean.
    """
    monthly_counts = _count_voyages_by_period(
        Site(spark, place).star, month_index("ano", "mes")
    )
    seasonal_stats = aggregate(
        monthly_counts,
        F.expr("period % 12 AS season"),
        months=F.count("*"),
        last_month=F.max("period"),
        mean_month=F.avg("period"),
        mean_voyages=F.avg("voyages"),
        covariation=F.regr_sxy("voyages", "period"),
        variation=F.regr_sxx("voyages", "period"),
    )
    model_params = aggregate(
        seasonal_stats,
        is_seasonal=F.sum("months") >= MIN_SEASONAL_MONTHS,
        flat=safe_divide("sum(months * mean_voyages)", F.sum("months")),
        slope=safe_divide(F.sum("covariation"), F.sum("variation")),
        centres="map_from_entries(collect_list(struct(season, struct(mean_month, mean_voyages))))",
        future=F.sequence(
            F.max("last_month") + 1, F.max("last_month") + 12 * HORIZON_YEARS
        ),
    )
    future_months = model_params.select(
        "*", F.explode("future").alias("period")
    ).selectExpr("*", "centres[period % 12] AS centre")
    prediction = F.expr(
        "if(is_seasonal, centre.mean_voyages + slope * (period - centre.mean_month), flat)"
    )
    cumulative_voyages = F.sum("voyages").over(Window.orderBy("period"))
    return project(
        future_months.withColumn("voyages", F.greatest(prediction, F.lit(0.0))),
        ano="int(period DIV 12)",
        mes="period % 12 + 1",
        voyages="voyages",
        cumulative_voyages=cumulative_voyages,
        cumulative_mb=estimate_storage_mb(cumulative_voyages),
    )
