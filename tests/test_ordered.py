"""Tests that the distributed window functions match native Spark windows, even when groups span partitions."""

import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quaystar.operators import ordered
from tests.compare import sorted_rows_of

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def rows(spark):
    """Return skewed rows: half share a key, a sixth have a null key, the rest form small groups. `note` has nulls."""
    return spark.range(3000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 50 WHEN id % 3 = 0 THEN NULL ELSE id % 401 END AS key",
        "xxhash64(id) AS place",
        "id % 7 - 2 AS amount",
        "nullif(id % 4, 0) AS note",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_windows_match_native_windows(rows, keys):
    amount = F.col("amount")
    window = Window.partitionBy(*keys).orderBy("place")
    actual_df = ordered.with_ordered_windows(
        rows,
        keys,
        ["place"],
        so_far=ordered.running_sum(amount),
        overall=ordered.total(amount),
        before=ordered.lag_row("note"),
        after=ordered.lead_row("note"),
    )
    expected_df = rows.select(
        "*",
        F.sum(amount).over(window),
        F.sum(amount).over(Window.partitionBy(*keys)),
        F.lag(F.struct("note")).over(window),
        F.lead(F.struct("note")).over(window),
    )
    assert (
        actual_df.orderBy("place").collect() == expected_df.orderBy("place").collect()
    )


@pytest.mark.parametrize("partitions", ["1", "5", "64"])
def test_row_numbers_are_consecutive_at_any_partition_count(
    rows, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    numbered = sorted_rows_of(
        ordered.number_rows(rows.select("place"), ["place"], "number")
    )
    assert [number for _, number in numbered] == list(range(1, 3001))


def test_ties_share_a_rank(rows):
    expected_df = rows.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(F.desc("amount")))
    )
    assert sorted_rows_of(
        ordered.rank_descending(rows, ["key"], "amount", "rank")
    ) == sorted_rows_of(expected_df)


def test_median_bounds_are_exact(rows):
    values_df = rows.selectExpr("key", "place % 300 AS value")
    groups = values_df.groupBy("key").agg(F.collect_list("value")).collect()
    bounds_df = ordered.compute_median_bounds(
        values_df.groupBy("key", "value").count(), ["key"], "value", "count"
    )
    assert set(bounds_df.collect()) == {
        (key, statistics.median_low(v), statistics.median_high(v)) for key, v in groups
    }
