"""Small-scale tests of query plan and scratch storage properties that only matter on a cluster."""

import re
import subprocess
import sys
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystar import execution
from quaystar.jobs import all_jobs, get_reference_sql
from quaystar.model.feeds import VOYAGE_FEED
from quaystar.model.star import FACT
from quaystar.operators import graph, ordered
from quaystar.operators.relational import (
    aggregate_with_distinct_ids,
    join_lookup,
    prefilter_by_keys,
)
from quaystar.plans.loading.feed import _rejected_records, load_feed_records
from quaystar.plans.staging.feeds import deduplicate_voyages, parse_feed
from quaystar.site import Site
from tests.compare import assert_matches_sql, sorted_rows_of
from tests.datasets import voyage_record

ROWS = 300_000


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return a DataFrame where a third of the rows share one key, and scale the AQE thresholds down to its size."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        }
    )
    return spark.range(0, ROWS, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key"
    )


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def largest_partition_share(df: DataFrame) -> float:
    """Return the largest partition's row count as a fraction of `ROWS`."""
    tagged_df = execution.checkpoint(df.withColumn("task", F.spark_partition_id()))
    return max(size for _, size in tagged_df.groupBy("task").count().collect()) / ROWS


def test_join_lookup_splits_hot_key_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert largest_partition_share(skewed.join(counts_df, "key", "left")) > 0.3
    assert largest_partition_share(join_lookup(skewed, counts_df, ["key"])) < 0.1
    assert (
        largest_partition_share(
            join_lookup(skewed, counts_df, ["key"], nulls_match=True)
        )
        < 0.1
    )


def test_ordered_windows_split_hot_key(skewed):
    assert (
        largest_partition_share(
            ordered.with_ordered_windows(
                skewed, ["key"], ["id"], before=ordered.lag_row("id")
            )
        )
        < 0.15
    )


def test_distinct_ids_are_counted_exactly_across_bitmaps(spark):
    ids = [-(2**63), -65, -64, -1, 0, 0, 63, 64, 64, 2**63 - 1]
    df = spark.createDataFrame([(1, value) for value in ids], "key int, id bigint")
    assert aggregate_with_distinct_ids(
        df, "key", "id", "ids", size="count(*)"
    ).collect() == [(1, 8, 10)]


def test_prefilter_by_keys_only_filters_large_tables(spark, monkeypatch):
    stored_df = execution.stage(spark.range(0, 400, 1, 40), "stored").rows
    batch_df = spark.createDataFrame([(7,), (7,), (999,), (None,)], "id bigint")
    assert prefilter_by_keys(stored_df, batch_df) is stored_df
    monkeypatch.setattr("quaystar.operators.relational.LARGE_TABLE_BYTES", 1000)
    assert sorted_rows_of(prefilter_by_keys(stored_df, batch_df)) == [(7,)]


def test_rejecting_few_invalid_records_broadcasts_only_matching_voyages(spark, plan):
    # Synthetic records that are intentionally malformed.
    voyage_ids = {1: "5", 2: "1500", 3: "unknown", 2500: "1500", 2501: "3000"}
    records = [
        voyage_record(record_no, idviagem=key, peso="heavy")
        for record_no, key in voyage_ids.items()
    ]
    invalid_df = parse_feed(
        spark.createDataFrame(records, VOYAGE_FEED.schema), VOYAGE_FEED
    ).unsound
    facts_df = execution.stage(spark.range(1000).toDF(FACT.key), "facts").rows
    voyages_df = execution.stage(
        spark.range(1000, 2000).selectExpr("id AS idviagem", "id AS record_no"),
        "voyages",
    ).rows
    rejected_df = _rejected_records(invalid_df, facts_df, voyages_df).select(
        "record_no"
    )
    assert sorted(rejected_df.collect()) == [(2,), (3,), (2501,)]
    broadcast_row_counts = re.findall(
        r"BroadcastQueryStage .*rowCount=([^,)]+)", plan(rejected_df)
    )
    assert max(map(float, broadcast_row_counts)) <= len(records)


def test_voyage_extract_pushes_down_filter_and_stays_in_jvm(spark, sample, plan):
    plan_text = plan(all_jobs()["voyage_extract"](spark, sample))
    assert "EqualTo(status,concluida)" in plan_text
    assert not any(
        operator in plan_text
        for operator in ("Python", "Cartesian", "NestedLoop", "Window")
    )


def test_growth_forecast_scans_one_fact_column_once(spark, sample, plan):
    plan_text = plan(all_jobs()["growth_forecast"](spark, sample))
    assert (
        plan_text.count("f_viagem.parquet") == 1
        and "ReadSchema: struct<d_tempo_partida:bigint>" in plan_text
    )


def test_company_table_is_scanned_only_by_reports_that_use_it(spark, sample, plan):
    assert "empresabarco.parquet" in plan(all_jobs()["star_view"](spark, sample))
    assert "empresabarco.parquet" not in plan(all_jobs()["slice_dice"](spark, sample))


def test_star_view_joins_vessels_after_both_dimension_shuffles(
    spark, sample, spread_out, plan
):
    plan_text = plan(all_jobs()["star_view"](spark, sample))
    fact_shuffles = [
        columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan_text)
        if FACT.key in columns
    ]
    assert ["barco_nome" in columns for columns in fact_shuffles[:2]] == [False, False]
    assert (
        "ShuffledHashJoin Inner BuildRight" in plan_text
        and "Broadcast" not in plan_text
    )
    assert "ShuffledHashJoin" not in plan(spark.table("star_view"))


def test_vessels_use_shuffled_hash_join_only_between_broadcast_and_task_limits(
    spark, sample, plan, request, monkeypatch
):
    assert "ShuffledHashJoin" not in plan(all_jobs()["star_view"](spark, sample))
    request.getfixturevalue("spread_out")
    monkeypatch.setattr("quaystar.operators.relational.MAX_HASHED_BYTES_PER_TASK", 100)
    assert "ShuffledHashJoin" not in plan(all_jobs()["star_view"](spark, sample))


def test_star_view_matches_reference_sql_with_broadcast_disabled(
    spark, any_data, spread_out
):
    assert_matches_sql(
        all_jobs()["star_view"](spark, any_data),
        get_reference_sql("star_view"),
        any_data,
    )


def test_origin_rollup_shuffles_vessel_ids_with_only_port_id(spark, sample, plan):
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]",
        plan(all_jobs()["origin_rollup"](spark, sample)),
    )
    vessel_shuffles = {
        re.sub(r"#\d+L?", "", columns)
        for columns in shuffles
        if "d_barco_idbarco" in columns
    }
    assert vessel_shuffles == {"d_localizacao_idlocalizacao, d_barco_idbarco"}


def test_top_voyages_are_limited_before_the_shuffle(spark, sample, plan):
    assert "row_number(), 5, Partial" in plan(
        all_jobs()["drill_through_top_voyages"](spark, sample)
    )


def test_each_feed_field_is_parsed_once(spark, sample, plan):
    plan_text = plan(deduplicate_voyages(Site(spark, sample).feed(VOYAGE_FEED)))
    assert (
        plan_text.count("RLIKE(datapartida") == plan_text.count("RLIKE(idviagem") == 1
    )


def test_task_functions_do_not_need_the_package_on_executors():
    pickled = cloudpickle.dumps(graph._make_local_component_finder(1, 10))
    unpickle_script = "import pickle, sys; sys.modules['quaystar'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", unpickle_script], input=pickled, check=True)


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    def create_staged_dir() -> Path:
        (file,) = execution.stage(spark.range(0, 1, 1, 1), "rows").rows.inputFiles()
        return Path(file.removeprefix("file://")).parent

    unscoped_dir = create_staged_dir()
    with execution.scratch_scope(spark):
        (scoped_dir,) = execution.run_concurrently(spark, create_staged_dir)
        assert (
            scoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
            and scoped_dir.exists()
        )
    assert unscoped_dir.exists() and not scoped_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    fake_sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.scratch_path(SimpleNamespace(sparkContext=fake_sc, conf={}), "rows")
