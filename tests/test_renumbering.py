"""Tests for reassigning feed dimension ids that collide with operational ids: the new ids and the fact rows scanned."""

import pytest

from quaystar.model.feeds import VOYAGE_FEED
from quaystar.model.star import FACT
from quaystar.plans.loading.alternating import load_alternating_sources
from quaystar.plans.loading.feed import load_feed_records
from quaystar.plans.loading.minted import _find_free_id_block, reassign_colliding_ids
from quaystar.site import Site
from quaystar.sources.warehouse import Warehouse
from tests import datasets
from tests.compare import sorted_rows_of

ID_BLOCK_SIZE = 2**40
FEED_VOYAGE_ID = 900_000


def make_id_collision_scenario(data_dir, *extra_facts: tuple):
    """Write a dataset whose feed adds one new vessel. Its generated id, 11, collides with an operational vessel's."""
    facts = [datasets.fact_row(100, d_barco_idbarco=10), *extra_facts]
    return datasets.write_harbour(
        data_dir, f_viagem=facts, voyage_feed=[datasets.voyage_record(FEED_VOYAGE_ID)]
    )


def warehouse_after_feed_load(ctx: Site) -> Warehouse:
    warehouse = ctx.warehouse()
    load_feed_records(warehouse, ctx.feed(VOYAGE_FEED))
    return warehouse


def rows_read(spark, action) -> int:
    """Run `action` and return the number of rows its Spark tasks read from files."""
    sc, tag = spark.sparkContext, f"step-{id(action)}"
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(s).inputRecords()
        for s in stage_ids
        if tracker.getStageInfo(s)
    )


def test_id_reassignment_skips_facts_older_than_colliding_ids(spark, tmp_path):
    historical_facts = [
        datasets.fact_row(voyage_id, d_barco_idbarco=10)
        for voyage_id in range(1000, 6000)
    ]
    ctx = Site(spark, make_id_collision_scenario(tmp_path, *historical_facts))
    warehouse = warehouse_after_feed_load(ctx)
    assert (
        0
        < rows_read(spark, lambda: reassign_colliding_ids(warehouse, ctx.source))
        < len(historical_facts)
    )
    assert sorted_rows_of(warehouse.read("renumbered_facts")) == [(FEED_VOYAGE_ID, 1)]
    assert sorted_rows_of(warehouse.table(FACT).groupBy("d_barco_idbarco").count()) == [
        (10, 5001),
        (ID_BLOCK_SIZE + 1, 1),
    ]


def test_id_reassignment_handles_null_duplicate_and_orphaned_fact_keys(spark, tmp_path):
    ctx = Site(spark, make_id_collision_scenario(tmp_path))
    warehouse = warehouse_after_feed_load(ctx)
    keys = [(101, None), (102, 11), (102, 11), (103, ID_BLOCK_SIZE + 1)]
    invalid_facts = [
        datasets.fact_row(voyage_id, d_barco_idbarco=vessel_id)
        for voyage_id, vessel_id in keys
    ]
    with warehouse.change() as txn:
        txn.add_facts(spark.createDataFrame(invalid_facts, FACT.schema), "test")
    reassign_colliding_ids(warehouse, ctx.source)
    reassigned_id = 2 * ID_BLOCK_SIZE + 1
    assert sorted_rows_of(
        warehouse.table(FACT).select(FACT.key, "d_barco_idbarco")
    ) == [
        (100, 10),
        (101, None),
        (102, reassigned_id),
        (102, reassigned_id),
        (103, ID_BLOCK_SIZE + 1),
        (FEED_VOYAGE_ID, reassigned_id),
    ]
    assert sorted_rows_of(warehouse.read("renumbered_facts")) == [
        (102, 1),
        (102, 1),
        (FEED_VOYAGE_ID, 1),
    ]


@pytest.mark.parametrize(
    ("taken", "spent", "stretch"),
    [
        ([], 0, 1),
        ([None, -5, 7, 7], 9, 1),
        ([1, 3 * ID_BLOCK_SIZE, 4 * ID_BLOCK_SIZE], ID_BLOCK_SIZE + 2, 5),
        ([1, 2**62 - 1, 2**63 - 1], 9, 1),
        ([1, 5 * ID_BLOCK_SIZE], 2**62, 6),
        ([-1], 2**62 - 1, 0),
    ],
)
def test_finds_highest_free_id_block_above_or_below_allocated_ids(
    spark, taken, spent, stretch
):
    ids_df = spark.createDataFrame([(value,) for value in taken], "id bigint")
    assert _find_free_id_block(ids_df, spent) == stretch * ID_BLOCK_SIZE


def test_lists_loaded_facts_without_reading_preexisting_fact_files(spark, tmp_path):
    facts_df = load_alternating_sources(spark, make_id_collision_scenario(tmp_path))
    assert not any(file.endswith("f_viagem.parquet") for file in facts_df.inputFiles())
    assert sorted_rows_of(
        facts_df.select(FACT.key, "source", "keys_moved", "barco_nome")
    ) == [
        (1, "relational", 0, "Aurora"),
        (2, "relational", 0, "Boreal"),
        (FEED_VOYAGE_ID, "feed", 1, "Delta"),
    ]
