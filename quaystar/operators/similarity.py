"""Fuzzy name matching at edit distance 1, using deletion variants to avoid pairwise comparison.

Each name is expanded into itself and one variant per deleted character. Two names differ by a substitution
if and only if deleting the same position makes them equal, and by an insertion if and only if deleting
a character from one gives the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaystar.operators.relational import project


def _with_deletion_variants(
    df: DataFrame, name_col: str, position_col: str
) -> DataFrame:
    """Explode each name into one row per ``variant``, with the deleted position (0 for none) in ``position_col``."""
    variant_sql = f"concat(left({name_col}, {position_col} - 1), substring({name_col}, {position_col} + 1))"
    exploded = df.selectExpr(
        "*", f"explode(sequence(0, length({name_col}))) AS {position_col}"
    )
    return exploded.selectExpr("*", f"{variant_sql} AS variant")


def link_similar_names(
    df: DataFrame, node_col: str, name_col: str, within: Sequence[str]
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting all rows that match on ``within`` and whose names are one edit apart.

    Rows must be unique on ``within`` and name together. The alphabet size then bounds how many share a variant.
    """
    variant_key = [*within, "variant"]
    insertion_match = F.min(F.when(F.col("cut") == 0, F.col(node_col))).over(
        Window.partitionBy(*variant_key)
    )
    substitution_match = F.min(node_col).over(
        Window.partitionBy(*variant_key).orderBy("cut").rangeBetween(0, 0)
    )
    return (
        project(
            _with_deletion_variants(df, name_col, "cut"),
            a=node_col,
            b=F.coalesce(insertion_match, substitution_match),
        )
        .where("a <> b")
        .distinct()
    )


def find_similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the pairs within edit distance 1 from two single-column DataFrames of distinct names."""
    (left_col,), (right_col,) = left.columns, right.columns
    candidates = _with_deletion_variants(left, left_col, "our_cut").join(
        _with_deletion_variants(right, right_col, "their_cut"), "variant"
    )
    return (
        candidates.where("our_cut = their_cut OR 0 IN (our_cut, their_cut)")
        .select(left_col, right_col)
        .distinct()
    )
