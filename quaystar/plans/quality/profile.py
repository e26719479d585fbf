"""Single-pass profiling of the raw feeds using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.functions.text import fold
from quaystar.jobs import DataLocation, job
from quaystar.model.feeds import ENRICHMENT_FEED, VOYAGE_FEED
from quaystar.model.spec import Feed
from quaystar.operators.relational import aggregate, project, union_all
from quaystar.operators.sketches import SKETCH_BITS, partial_sketches
from quaystar.site import Site

NAME_FIELDS = ("nomebarco", "nomecondutor", "cidade_origem")

# At this sketch size, the count error is below 0.025% of the records. A name in 0.2% of records therefore always
# passes the threshold, one in under 0.1% never does, and at most 800 names can pass.
MAX_TRACKED_NAMES = 10_000
MIN_FREQUENT_SHARE = 0.0015
MAX_FREQUENT_NAMES = 1000


def profile_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Profile a feed in a single pass, returning one row per field."""

    def build_partial_profile_sql(field: str) -> str:
        # Hash the values first because the HLL sketch ignores empty strings.
        return f"""struct(
            count_if({field} IS NULL) AS nulls, count_if({field} = '') AS empties, max(length({field})) AS longest,
            hll_sketch_agg(nvl2({field}, xxhash64({field}), NULL), {SKETCH_BITS}) AS sketch
        )"""

    def build_merged_profile_sql(field: str) -> str:
        return f"""struct(
            '{feed.name}' AS table_name, '{field}' AS column_name, coalesce(sum(records), 0) AS records,
            coalesce(sum({field}.nulls), 0) AS null_count, coalesce(sum({field}.empties), 0) AS empty_count,
            max({field}.longest) AS max_length, hll_sketch_estimate(hll_union_agg({field}.sketch)) AS distinct_count
        )"""

    partials = partial_sketches(
        records,
        records="count(*)",
        **{field: build_partial_profile_sql(field) for field in feed.columns},
    )
    return aggregate(
        partials,
        fields=f"array({', '.join(map(build_merged_profile_sql, feed.columns))})",
    ).select(F.inline("fields"))


@job
def approx_feed_profile(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Report null, empty-string and approximate distinct counts and the maximum length per field of both feeds."""
    ctx = Site(spark, place)
    return union_all(
        profile_fields(ctx.feed(feed), feed) for feed in (VOYAGE_FEED, ENRICHMENT_FEED)
    )


@job
def approx_frequent_members(spark: SparkSession, place: DataLocation) -> DataFrame:
    """Find the most frequent vessel, skipper and city names in the voyage feed, with estimated record counts."""
    records = Site(spark, place).feed(VOYAGE_FEED)
    names = project(
        records, **{field: F.nullif(fold(field), F.lit("")) for field in NAME_FIELDS}
    )
    partials = partial_sketches(
        names.unpivot([], list(NAME_FIELDS), "column_name", "name"),
        "column_name",
        total="count(*)",
        sketch=f"approx_top_k_accumulate(name, {MAX_TRACKED_NAMES})",
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_NAMES}), {MAX_FREQUENT_NAMES})"
    return (
        aggregate(partials, "column_name", total="sum(total)", leaders=top_k_sql)
        .select("total", "column_name", F.inline("leaders").alias("value", "records"))
        .where(
            F.isnotnull("value")
            & (F.col("records") >= F.col("total") * MIN_FREQUENT_SHARE)
        )
        .drop("total")
    )
