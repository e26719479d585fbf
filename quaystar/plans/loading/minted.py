"""Prevent and resolve collisions between feed-allocated ids and operational source ids.

Operational members keep their source ids, and feed members are allocated ids above the highest stored
id. If the source later uses an id allocated to a feed member, its voyages would silently reference the
wrong member. The warehouse therefore records the allocated ranges, and such a load is rejected until
the colliding feed members have been assigned new ids.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.execution import WriteResult, run_concurrently, stage
from quaystar.model.spec import ForeignKey, Table, TableReader
from quaystar.model.star import FACT, MEMBER_FKS
from quaystar.operators.dimensions import remap_ids
from quaystar.operators.integrity import IntegrityError
from quaystar.operators.ordered import number_rows
from quaystar.operators.relational import (
    aggregate,
    filter_new_rows,
    project,
    single_row,
    union_all,
)
from quaystar.sources.export import MEMBER_SOURCES
from quaystar.sources.store import FILE_PATH_COLUMN, Transaction, Snapshot
from quaystar.sources.warehouse import StarTransaction, Warehouse

# Reassigned ids start at an unused block of 2 ** 40 ids. Later feed loads continue allocating from there.
_ID_BLOCK_BITS = 40


class IdCollisionError(IntegrityError):
    """Raised when an operational voyage references an id allocated to a feed member."""

    def __init__(self, voyage: int) -> None:
        super().__init__(
            f"operational voyage {voyage} uses a member id that a feed load gave to another member; "
            "run renumber_feed_members, and then this load again"
        )


def remapped_ids_table(dimension: Table) -> str:
    """Return the name of the table mapping each ``old_id`` released to the source to its feed member's ``new_id``."""
    return f"moved_{dimension.name}"


def retired_ids_table(dimension: Table) -> str:
    """Return the name of the table mapping each ``retired_id`` to the ``surviving_id`` it was merged into."""
    return f"retired_{dimension.name}"


def record_allocated_ids(
    change: Transaction, dimension: Table, first: int, last: int
) -> None:
    """Record an allocated id range, extending the latest range if the two are contiguous."""
    ranges = change.notes.setdefault(f"minted_{dimension.name}", [])
    if ranges and ranges[-1][1] + 1 == first:
        ranges[-1][1] = last
    else:
        ranges.append([first, last])
    record_id_high_water_mark(change, dimension, last)


def record_id_high_water_mark(
    change: Transaction, dimension: Table, max_id: int
) -> None:
    """Record that ids up to ``max_id`` must not be allocated, even if their members no longer exist."""
    change.notes[f"spent_{dimension.name}"] = get_id_high_water_mark(
        change, dimension, max_id
    )


def get_id_high_water_mark(
    warehouse: Snapshot, dimension: Table, lower_bound: int | None = None
) -> int | None:
    return max(
        {warehouse.notes.get(f"spent_{dimension.name}"), lower_bound} - {None},
        default=None,
    )


def is_feed_allocated(warehouse: Snapshot, dimension: Table, column: str) -> Column:
    """Return a predicate testing whether the id in ``column`` is in a range allocated by a feed load."""
    ranges = warehouse.notes.get(f"minted_{dimension.name}", [])
    range_predicates = [
        f"{column} BETWEEN {first} AND {last}" for first, last in ranges
    ]
    return F.expr(" OR ".join(["false", *range_predicates]))


def resolve_source_keys(voyages: DataFrame, warehouse: Snapshot) -> DataFrame:
    """Remap retired source ids to surviving ids, and flag voyages that use a feed member's id as ``colliding``."""
    has_collision = F.lit(False)
    for fk in MEMBER_FKS:
        is_feed_id = is_feed_allocated(warehouse, fk.parent, fk.column)
        if remapped_ids_table(fk.parent) in warehouse:
            released_ids = project(
                warehouse.read(remapped_ids_table(fk.parent)),
                **{fk.column: "old_id", fk.role: "true"},
            )
            voyages = voyages.join(released_ids, fk.column, "left")
            is_feed_id = is_feed_id & F.isnull(fk.role)
        has_collision |= is_feed_id
    voyages = voyages.withColumn("colliding", has_collision).drop(
        *[fk.role for fk in MEMBER_FKS]
    )
    for fk in MEMBER_FKS:
        if retired_ids_table(fk.parent) in warehouse:
            voyages = remap_ids(
                voyages, fk.column, warehouse.read(retired_ids_table(fk.parent))
            )
    return voyages


def remap_fact_keys(
    change: StarTransaction,
    id_mappings: dict[ForeignKey, DataFrame],
    log_table: str,
    candidate_filter: str = "true",
) -> None:
    """Apply id mappings to the fact table's foreign keys, writing the number of changed keys per fact to ``log_table``.

    ``candidate_filter`` is a predicate that must match every fact with an old id. It lets the scan skip other rows.
    """

    def apply_mappings(facts: DataFrame) -> DataFrame:
        facts = facts.withColumn("keys_changed", F.lit(0))
        for fk, id_mapping in id_mappings.items():
            facts = remap_ids(facts, fk.column, id_mapping, "keys_changed")
        return facts

    remapped_facts = apply_mappings(
        change.read_located(FACT.name).where(candidate_filter)
    ).where("keys_changed > 0")
    affected_facts = stage(
        remapped_facts.select(FACT.key, "keys_changed", FILE_PATH_COLUMN),
        "repointed-facts",
    ).rows
    if change.replace(log_table, affected_facts.drop(FILE_PATH_COLUMN)).count:
        change.update_facts(affected_facts, apply_mappings)


def reassign_colliding_ids(warehouse: Warehouse, source: TableReader) -> None:
    """Assign unused ids to feed members that collide with operational members and update their facts, in one commit."""
    results = run_concurrently(
        warehouse.spark,
        *[partial(_colliding_ids, warehouse, source, fk) for fk in MEMBER_FKS],
    )
    collisions = {
        fk: ids for fk, ids in zip(MEMBER_FKS, results, strict=True) if ids.count
    }
    if not collisions:
        return
    range_predicates = [
        f"{fk.column} BETWEEN {ids.metrics['low']} AND {ids.metrics['high']}"
        for fk, ids in collisions.items()
    ]
    with warehouse.change() as change:
        tasks = [
            partial(_reassign_member_ids, change, source, fk, ids.rows)
            for fk, ids in collisions.items()
        ]
        id_mappings = run_concurrently(change.spark, *tasks)
        remap_fact_keys(
            change,
            dict(zip(collisions, id_mappings, strict=True)),
            "renumbered_facts",
            " OR ".join(range_predicates),
        )


def _colliding_ids(
    warehouse: Warehouse, source: TableReader, link: ForeignKey
) -> WriteResult:
    dimension = link.parent
    source_ids = project(source(MEMBER_SOURCES[dimension]), old_id=dimension.key)
    ids = source_ids.where(is_feed_allocated(warehouse, dimension, "old_id"))
    if remapped_ids_table(dimension) in warehouse:
        ids = filter_new_rows(
            ids, warehouse.read(remapped_ids_table(dimension)), "old_id"
        )
    return stage(ids, "colliding-ids", low=F.min("old_id"), high=F.max("old_id"))


def _reassign_member_ids(
    change: StarTransaction, source: TableReader, link: ForeignKey, colliding: DataFrame
) -> DataFrame:
    dimension = link.parent
    members = change.table(link.parent)
    used_id_dfs = [
        project(df, id=dimension.key)
        for df in (members, source(MEMBER_SOURCES[dimension]))
    ]
    high_water_mark = get_id_high_water_mark(change, dimension, 0)
    block_start = _find_free_id_block(
        union_all([*used_id_dfs, project(change.table(FACT), id=link.column)]),
        high_water_mark,
    )
    id_mapping = number_rows(colliding, ["old_id"], "new_id").withColumn(
        "new_id", F.col("new_id") + block_start
    )
    written_mapping = change.append(remapped_ids_table(dimension), id_mapping)
    record_allocated_ids(
        change, dimension, block_start + 1, block_start + written_mapping.count
    )
    change.replace(
        dimension.name, remap_ids(members, dimension.key, written_mapping.rows)
    )
    if (retired_table := retired_ids_table(dimension)) in change:
        change.replace(
            retired_table,
            remap_ids(
                remap_ids(
                    change.read(retired_table), "retired_id", written_mapping.rows
                ),
                "surviving_id",
                written_mapping.rows,
            ),
        )
    return written_mapping.rows


def _find_free_id_block(used_ids: DataFrame, high_water_mark: int) -> int:
    """Return the start of the highest unused id block that directly follows a used block and is safely below overflow.

    ``high_water_mark`` also counts as used. Lower ids matter only if no such block exists above it, so the first
    pass filters them out, which lets the scans skip every row group without a higher id.
    """

    def find_highest_free_block(ids: DataFrame) -> int | None:
        ids = ids.union(single_row(ids.sparkSession, id=high_water_mark))
        used_blocks = project(ids, stretch=F.shiftright("id", _ID_BLOCK_BITS))
        used_and_next_blocks = used_blocks.selectExpr(
            "stack(2, stretch, true, stretch + 1, false) AS (stretch, used)"
        )
        free_blocks = aggregate(
            used_and_next_blocks, "stretch", used="any(used)"
        ).where("NOT used")
        return (
            free_blocks.where(F.col("stretch") < 2 ** (62 - _ID_BLOCK_BITS))
            .agg(F.max("stretch"))
            .first()[0]
        )

    return (
        find_highest_free_block(used_ids.where(F.col("id") > high_water_mark))
        or find_highest_free_block(used_ids)
    ) << _ID_BLOCK_BITS
