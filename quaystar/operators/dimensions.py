"""Dimension maintenance: detect new members, assign surrogate keys and resolve natural keys to ids.

Natural key matching ignores case and trailing spaces, and a key that contains a null never matches.
If several existing members share a natural key, it resolves to the lowest id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.functions.text import fold
from quaystar.model.spec import ForeignKey, Table
from quaystar.operators.ordered import number_rows
from quaystar.operators.relational import (
    aggregate,
    keep_first,
    join_lookup,
    filter_new_rows,
    project,
)


def normalize_natural_key(
    dimension: Table, columns: Sequence[str] | None = None
) -> dict[str, Column]:
    """Return normalised join key expressions for ``columns``, which default to the dimension's natural key."""
    column_pairs = zip(
        dimension.natural_key, columns or dimension.natural_key, strict=True
    )
    return {
        f"_match_{key_col}": (
            fold(source_col) if key_col in dimension.text_columns else F.col(source_col)
        )
        for key_col, source_col in column_pairs
    }


def get_referenced_ids(df: DataFrame, fk: ForeignKey) -> DataFrame:
    """Return the distinct foreign key values in ``df``, aliased to the parent's primary key column."""
    return project(df, **{fk.parent.key: fk.column}).distinct()


def find_new_members_by_id(
    df: DataFrame, fk: ForeignKey, source_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the ``source_df`` members referenced by ``df`` but missing from ``existing_df``, keeping their ids."""
    key = fk.parent.key
    return source_df.join(
        filter_new_rows(get_referenced_ids(df, fk), existing_df, key), key, "left_semi"
    )


def assign_surrogate_keys(
    members_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    order: Sequence[str],
    start_after: int | None = None,
) -> DataFrame:
    """Assign consecutive ids in ``order``, starting after both the maximum existing id (or 0) and ``start_after``."""
    max_id = existing_df.agg(
        F.greatest(F.coalesce(F.max(key), F.lit(0)), F.lit(start_after))
    ).scalar()
    return number_rows(members_df, order, key).withColumn(key, F.col(key) + max_id)


def find_new_members_by_natural_key(
    source_df: DataFrame,
    existing_df: DataFrame,
    dimension: Table,
    order: Sequence[str],
    start_after: int | None = None,
) -> DataFrame:
    """Return one member, with a new surrogate key, per natural key in ``source_df`` but not in ``existing_df``.

    The first occurrence in ``order`` determines a member's spelling, its other attributes and its position in
    the id sequence.
    """
    join_keys = normalize_natural_key(dimension)
    deduplicated_df = keep_first(
        source_df.withColumns(join_keys), list(join_keys), order
    )
    new_df = filter_new_rows(
        deduplicated_df, project(existing_df, **join_keys), *join_keys
    ).drop(*join_keys)
    return assign_surrogate_keys(new_df, existing_df, dimension.key, order, start_after)


def find_first_occurrences(
    df: DataFrame, columns: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Return each column's distinct values as ``output_col``, with their minimum ``order_col``.

    ``role`` is the column's index. Sorting by ``order_col`` and ``role`` reproduces the order of a row-by-row scan.
    """
    exploded_df = df.select(
        order_col, F.posexplode(F.array(*columns)).alias("role", output_col)
    )
    return aggregate(exploded_df, output_col, "role", **{order_col: F.min(order_col)})


def resolve_keys(
    df: DataFrame, fk: ForeignKey, existing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the foreign key column by looking up the natural key in ``columns``. Unmatched rows get null."""
    dimension = fk.parent
    join_keys = normalize_natural_key(dimension)
    ids_df = aggregate(
        project(existing_df, dimension.key, **join_keys),
        *join_keys,
        **{fk.column: F.min(dimension.key)},
    )
    return join_lookup(
        df.withColumns(normalize_natural_key(dimension, columns)),
        ids_df,
        list(join_keys),
    ).drop(*join_keys)


def find_duplicate_natural_keys(existing_df: DataFrame, dimension: Table) -> DataFrame:
    """Return members that share a natural key: ``member_id``, the canonical ``chosen_id`` and the ``members`` count."""
    join_keys = normalize_natural_key(dimension)
    keyed_df = project(existing_df, member_id=dimension.key, **join_keys)
    groups_df = aggregate(
        keyed_df, *join_keys, chosen_id=F.min("member_id"), members=F.count("*")
    ).where("members > 1")
    return join_lookup(keyed_df, groups_df, list(join_keys), "inner").drop(*join_keys)


def remap_ids(
    df: DataFrame, column: str, mapping_df: DataFrame, counter_col: str | None = None
) -> DataFrame:
    """Remap ``column`` using the (old id, new id) pairs in ``mapping_df``, incrementing ``counter_col`` on a match."""
    joined_df = df.join(
        mapping_df.toDF("_old_id", "_new_id"), F.col(column) == F.col("_old_id"), "left"
    )
    counter_update = (
        {counter_col: F.expr(f"{counter_col} + int(_new_id IS NOT NULL)")}
        if counter_col
        else {}
    )
    return joined_df.withColumns(
        {column: F.coalesce("_new_id", column), **counter_update}
    ).drop("_old_id", "_new_id")
