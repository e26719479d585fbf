"""Skew-tolerant projections, joins and deduplication.

No join here uses a broadcast hint. Spark broadcasts a side only after checking its size against
``spark.sql.autoBroadcastJoinThreshold``; above that it shuffles, and adaptive query execution (AQE) splits
the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from quaystar.execution import stage
from quaystar.model.spec import ForeignKey, TableReader

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)
LARGE_TABLE_BYTES = 256 * 1024 * 1024
# A join's hash table cannot spill, and needs several times the on-disk size of its rows.
MAX_HASHED_BYTES_PER_TASK = 8 * 1024 * 1024


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each Column or SQL expression (such as a column name) with its key in the mapping."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in columns.items()
    ]


def project(df: DataFrame, /, *keep_columns: str, **columns: Column | str) -> DataFrame:
    """Select ``keep_columns``, followed by new columns given as ``name=expression``."""
    return df.select(*keep_columns, *alias_columns(columns))


def aggregate(
    df: DataFrame, /, *by: Column | str, **aggregates: Column | str
) -> DataFrame:
    """Group by ``by`` and compute the aggregates given as ``name=expression``."""
    return df.groupBy(*by).agg(*alias_columns(aggregates))


def aggregate_with_distinct_ids(
    df: DataFrame, by: str, ids: str, name: str, **sums: Column | str
) -> DataFrame:
    """Group by ``by`` and compute the exact distinct count of integer ``ids`` as ``name``, plus additive aggregates.

    Ids are packed into 64-bit bitmaps, so adjacent ids go through the first shuffle as one row. A
    high-cardinality group has many bitmaps, which are distributed across all tasks.
    """
    bitmap_sql = f"bit_or(shiftleft(1L, int({ids} & 63)))"
    bitmaps = aggregate(df, by, F.shiftright(ids, 6), _ids=bitmap_sql, **sums)
    return aggregate(
        bitmaps,
        by,
        **{name: "sum(bit_count(_ids))"},
        **{column: f"sum({column})" for column in sums},
    )


def single_row(spark: SparkSession, **values: object) -> DataFrame:
    """Return one row of literals, with integers as bigint. Unlike ``createDataFrame``, this starts no Python worker."""
    literals = {
        name: F.lit(v).cast("bigint") if isinstance(v, int) else F.lit(v)
        for name, v in values.items()
    }
    return project(spark.range(1, numPartitions=1), **literals)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so it can eliminate joins against it."""
    return (
        spark.range(0)
        .where("false")
        .selectExpr(f"CAST(NULL AS struct<{schema}>) AS row")
        .select("row.*")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with zeros, preserving the column types."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {c: F.expr(f"coalesce(`{c}`, CAST(0 AS {dtypes[c]}))") for c in columns}
    )


def follow(
    df: DataFrame,
    fk: ForeignKey,
    tables: TableReader,
    *keep_columns: str,
    how: str = "inner",
    **columns: Column | str,
) -> DataFrame:
    """Join columns from the parent table that ``fk`` references. An inner join drops orphan rows."""
    parent_df = project(
        tables(fk.parent), *keep_columns, **{fk.column: fk.parent.key}, **columns
    )
    return df.join(parent_df, fk.column, how)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a large DataFrame to a ``lookup`` table that was just aggregated to one row per join key.

    AQE splits a skewed partition only if both sides of a join come directly from a shuffle, and Spark does
    not reshuffle an aggregate by its own grouping key. Joining on a computed copy of that key forces the shuffle.
    This costs nothing when the lookup table is small enough to be broadcast.
    """
    lookup = lookup.withColumns(
        {column: F.expr(f"greatest({column}, {column})") for column in on}
    )
    if not nulls_match:
        return df.join(lookup, list(on), how)
    key_aliases = {column: f"_twin_{column}" for column in on}
    condition = F.expr(
        " AND ".join(f"{column} <=> {alias}" for column, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def attach_totals(parent_df: DataFrame, key: str, *totals: DataFrame) -> DataFrame:
    """Join child table totals, each pre-aggregated to one row per ``key``. Parents without children get zeros.

    Joining two child tables before aggregating would fan out, multiplying each by the other's row count.
    """
    joined = reduce(lambda acc, child: acc.join(child, key, "left"), totals, parent_df)
    return fill_zero(
        joined,
        [column for child in totals for column in child.columns if column != key],
    )


def filter_new_rows(incoming: DataFrame, existing: DataFrame, *key: str) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``."""
    return incoming.join(existing.select(*key), list(key), "left_anti")


def is_large(df: DataFrame) -> bool:
    """Return whether Spark's size estimate justifies extra steps to avoid a shuffle. Unknown sizes count as large."""
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        > LARGE_TABLE_BYTES
    )


def suits_hash_join(df: DataFrame) -> bool:
    """Return whether ``df`` is too large to broadcast but small enough for each task to hash its partition."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return (
        conf.autoBroadcastJoinThreshold()
        < size_bytes
        <= conf.numShufflePartitions() * MAX_HASHED_BYTES_PER_TASK
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large ``df`` to the rows matching ``keys``. A small one is returned unfiltered.

    An anti-join cannot broadcast its left side, so checking a small batch against a huge table would shuffle
    the table. A semi-join with the sides swapped only scans it, provided the keys are few enough to broadcast;
    staging them lets Spark check their size.
    """
    if not is_large(df):
        return df
    distinct_keys = stage(keys.distinct(), "wanted-keys").rows
    return stage(df.join(distinct_keys, keys.columns, "left_semi"), "wanted-rows").rows


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``, plus any aggregates over all the key's rows."""
    return _deduplicate_by_key("min_by", df, key, order_by, aggregates)


def keep_last(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by``, including its nulls, plus any aggregates."""
    return _deduplicate_by_key("max_by", df, key, order_by, aggregates)


def _deduplicate_by_key(
    agg_func: str,
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Deduplicate with an aggregate, not a window, so each task reduces a hot key to one row before the shuffle."""
    value_fields = [field for field in df.schema if field.name not in key]
    if len(order_by) == 1 and all(
        isinstance(field.dataType, _FIXED_WIDTH) for field in value_fields
    ):
        # Aggregating fixed-width columns individually lets Spark use a hash aggregate and avoid a sort.
        value_exprs = {
            field.name: f"{agg_func}({field.name}, {order_by[0]})"
            for field in value_fields
        }
        return aggregate(df, *key, **value_exprs, **aggregates)
    sort_key = f"struct({', '.join(order_by)})" if len(order_by) > 1 else order_by[0]
    row_sql = f"{agg_func}(struct({', '.join(field.name for field in value_fields)}), {sort_key})"
    return aggregate(df, *key, _row=row_sql, **aggregates).select(
        *key, "_row.*", *aggregates
    )


def update_by_key(
    target: DataFrame, updates: DataFrame, key: str, condition: Column | None = None
) -> DataFrame:
    """Overwrite the columns that ``updates`` shares with ``target`` on matching rows; never insert.

    ``updates`` must have one row per key, and its nulls also overwrite. The matching update stays in the result
    as the struct ``incoming`` (null if unmatched). ``condition`` may compare it with the existing values.
    """
    value_columns = [column for column in updates.columns if column != key]
    joined = target.join(
        updates.select(key, F.struct(*value_columns).alias("incoming")), key, "left"
    )
    should_update = F.col("incoming").isNotNull()
    if condition is not None:
        should_update &= condition
    shared = [column for column in value_columns if column in target.columns]
    return joined.withColumns(
        {
            c: F.when(should_update, F.col(f"incoming.{c}")).otherwise(F.col(c))
            for c in shared
        }
    )
