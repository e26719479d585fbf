"""Streaming aggregation of weekly sea conditions from the enrichment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import stage
from quaystar.functions.numbers import safe_divide
from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import ENRICHMENT_FEED
from quaystar.model.spec import Table, TableReader
from quaystar.model.star import ROUGH_SEA_STATES
from quaystar.operators.relational import aggregate, project
from quaystar.plans.staging.feeds import parse_sea_reports
from quaystar.site import Site
from quaystar.sources.keyed import KeyedTable
from quaystar.sources.store import Transaction
from quaystar.streaming.runner import Stream, maintain_table

# A week is closed once the watermark (the latest delivery date) is this many days past its end.
CLOSED_AFTER_DAYS = 14
LATE_REPORTS_TABLE = "late_sea_reports"

_COUNTS = {
    "reports": "count(*)",
    "unknown_labels": "count_if(estado_mar IS NULL)",
    "rough_reports": f"count_if(estado_mar IN {ROUGH_SEA_STATES})",
    "late_reports": "count_if(late)",
}
WEEKLY_SEA = KeyedTable(
    Table(
        "weekly_sea",
        {"week_of": "date", **dict.fromkeys(_COUNTS, "bigint"), "worst_state": "int"},
    ),
    key=("week_of",),
)


def _merge_weekly_reports(change: Transaction, reports: DataFrame) -> None:
    """Merge a micro-batch into the weekly totals.

    The watermark is the latest delivery date seen. Reports for closed weeks are flagged as late, not dropped.
    """
    watermark = F.lit(change.notes.get("seen_until")).cast("int")
    with_week_df = reports.withColumn(
        "week_of", F.expr("received_on - weekday(received_on)")
    )
    is_late = watermark >= F.unix_date("week_of") + 7 + CLOSED_AFTER_DAYS
    next_watermark = F.max(F.greatest(F.unix_date("received_on"), watermark))
    batch = stage(
        with_week_df.withColumn("late", is_late), "sea-batch", until=next_watermark
    )
    if batch.count:
        change.notes["seen_until"] = batch.metrics["until"]
    change.append(LATE_REPORTS_TABLE, batch.rows.where("late").drop("late"))
    weekly_df = aggregate(
        batch.rows, "week_of", **_COUNTS, worst_state="max(estado_mar)"
    )
    totals_df = WEEKLY_SEA.carry_over(
        WEEKLY_SEA.read(change),
        weekly_df,
        summed=list(_COUNTS),
        highest=["worst_state"],
    )
    WEEKLY_SEA.upsert(change, totals_df)


def weekly_sea() -> Stream:
    """Build the weekly sea conditions stream. Its only state is the weekly table, so late reports always count."""

    def read_reports(read: TableReader) -> DataFrame:
        return parse_sea_reports(read(ENRICHMENT_FEED))

    return Stream(
        "weekly_sea",
        [ENRICHMENT_FEED],
        read_reports,
        _merge_weekly_reports,
        order="received_on",
    )


@job
def stream_sea_conditions(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Maintain weekly sea report counts, with the worst sea state, rough-sea share and unknown label count.

    Reports for closed weeks are still counted. ``late_reports`` is the number that arrived after the week closed, and
    the reports themselves are stored in the ``late_sea_reports`` table.
    """
    return project(
        maintain_table(Site(spark, place), weekly_sea(), WEEKLY_SEA),
        "week_of",
        "reports",
        "unknown_labels",
        "worst_state",
        rough_share=safe_divide("rough_reports", "reports - unknown_labels"),
        late_reports="late_reports",
    )
