"""Primary key, not-null and foreign key checks, implemented as queries that return the violations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystar.model.spec import Table, TableReader
from quaystar.operators.relational import aggregate, project, union_all


class IntegrityError(RuntimeError):
    """Raised when rows violate a primary key, not-null or foreign key constraint."""


def _name_lookup_sql(index_col: str, names: Iterable[str]) -> str:
    """Return SQL that maps an index to its name, so that shuffles carry a small integer instead of a string."""
    return f"array({', '.join(map(repr, names))})[{index_col}]"


def find_key_violations(key_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return null and duplicate keys with their ``occurrences``, given single-column DataFrames by table name."""
    values_df = union_all(
        df.toDF("key").selectExpr(f"{i} AS set_no", "key")
        for i, df in enumerate(key_dfs.values())
    )
    return project(
        aggregate(values_df, "set_no", "key", copies="count(*)").where(
            "key IS NULL OR copies > 1"
        ),
        table_name=_name_lookup_sql("set_no", key_dfs),
        key_value="key",
        occurrences="copies",
        problem="if(key IS NULL, 'null_key', 'duplicate_key')",
    )


def find_null_violations(
    table_name: str, df: DataFrame, key: str, required_cols: Iterable[str]
) -> DataFrame:
    """Return one row per null in a required column, identified by ``key`` and the column name."""
    required_cols = list(required_cols)
    null_checks_sql = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in required_cols
    )
    return df.where(
        " OR ".join(f"{column} IS NULL" for column in required_cols)
    ).selectExpr(
        f"'{table_name}' AS table_name",
        key,
        f"explode(array_compact(array({null_checks_sql}))) AS column_name",
    )


def find_orphan_keys(
    child_dfs: Mapping[Table, DataFrame], reader: TableReader
) -> DataFrame:
    """Return foreign key values in ``child_dfs`` that have no parent row, with their ``orphan_rows`` count.

    Each child is scanned once for all its foreign keys and aggregated by id before the join to avoid skew.
    """
    table_fks = [(table, fk) for table in child_dfs for fk in table.links]
    parents = list(dict.fromkeys(fk.parent for _, fk in table_fks))

    def unpivot_foreign_keys(table: Table, df: DataFrame) -> DataFrame:
        stack_args = [
            f"{table_fks.index((table, fk))}, {parents.index(fk.parent)}, {fk.column}"
            for fk in table.links
        ]
        return df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (link_no, parent_no, id)"
        )

    references_df = union_all(
        unpivot_foreign_keys(table, df) for table, df in child_dfs.items()
    )
    counts_df = aggregate(
        references_df.where("id IS NOT NULL"), *references_df.columns, uses="count(*)"
    )
    parent_ids_df = union_all(
        reader(t).selectExpr(f"{i} AS parent_no", f"{t.key} AS id")
        for i, t in enumerate(parents)
    )
    return project(
        counts_df.join(parent_ids_df, ["parent_no", "id"], "left_anti"),
        table_name=_name_lookup_sql("link_no", [table.name for table, _ in table_fks]),
        column_name=_name_lookup_sql("link_no", [fk.column for _, fk in table_fks]),
        missing_id="id",
        parent_table=_name_lookup_sql("parent_no", [table.name for table in parents]),
        orphan_rows="uses",
    )


def require_no_violations(violations_df: DataFrame, description: str) -> None:
    """Raise :class:`IntegrityError` with the violation count and an example if there are any violations."""
    num_violations, example = violations_df.agg(
        F.count("*"), F.min(F.to_json(F.struct("*")))
    ).first()
    if num_violations:
        raise IntegrityError(
            f"{description}: {num_violations} violations, such as {example}"
        )
