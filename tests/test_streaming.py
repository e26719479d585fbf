"""Tests for crash recovery, replays and delivery order. Final results are compared with SQL elsewhere."""

import os
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from quaystar.model.feeds import ENRICHMENT_FEED, VOYAGE_FEED
from quaystar.model.operational import CONTAINERS, FEES
from quaystar.settings import Settings
from quaystar.sources.store import TableStore
from quaystar.sources.warehouse import Warehouse
from quaystar.streaming import conditions, loads, pairing, totals
from quaystar.streaming.runner import Stream
from tests import datasets
from tests.compare import sorted_rows_of
from tests.datasets import voyage_record

MONDAY = date(2024, 6, 3)


@pytest.fixture
def settings(tmp_path) -> Settings:
    for table in datasets.INPUT_TABLES:
        (tmp_path / "inbox" / table.name).mkdir(parents=True)
    datasets.write_harbour(
        tmp_path / "data", f_viagem=[datasets.fact_row(1), datasets.fact_row(2)]
    )
    return Settings(
        **{
            name: str(tmp_path / name)
            for name in ("data", "inbox", "warehouse", "output")
        }
    )


@pytest.fixture
def deliver(settings):
    def write_to_inbox(table, *rows: tuple) -> None:
        table_dir = Path(settings.inbox) / table.name
        datasets.write_table(table_dir.parent / "arriving", table, list(rows))
        (table_dir.parent / "arriving").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )

    return write_to_inbox


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_batch_is_processed_exactly_once_after_crash(
    spark, settings, deliver, monkeypatch, published
):
    original_commit = Stream.commit

    def failing_commit(stream, store, batch_df, batch_no):
        (
            original_commit(stream, store, batch_df, batch_no)
            if published
            else batch_df.collect()
        )
        raise ConnectionError

    deliver(VOYAGE_FEED, voyage_record(1))
    totals.stream_daily_arrivals(spark, settings)
    deliver(
        VOYAGE_FEED,
        voyage_record(4, idviagem="3", taxa="7"),
        voyage_record(2, idviagem="1"),
        voyage_record(3),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Stream, "commit", failing_commit)
        totals.stream_daily_arrivals(spark, settings)
    assert totals.stream_daily_arrivals(spark, settings).collect() == [
        (date(2024, 5, 3), "espanha", 2, 4, 172)
    ]


def test_batch_replay_is_idempotent(spark, settings, deliver):
    records = [voyage_record(1), voyage_record(2, peso="heavy")]
    deliver(VOYAGE_FEED, *records)
    assert loads.stream_voyage_feed_load(spark, settings).count() == 1
    warehouse = Warehouse.open(spark, settings.warehouse)
    version = warehouse.version
    loads.voyage_loader().commit(
        warehouse, spark.createDataFrame(records, VOYAGE_FEED.schema), batch_no=0
    )
    assert (
        warehouse.version == version
        and warehouse.read("rejected_voyage_feed").count() == 1
    )


def test_file_is_loaded_once_regardless_of_mtime(spark, tmp_path):
    settings = Settings(landing=str(tmp_path), warehouse=f"{tmp_path}/star")
    header, *lines = datasets.HARBOUR_VOYAGES.splitlines()
    (tmp_path / "voyage").mkdir()
    (tmp_path / "voyage/week 1.csv").write_text(
        f"{header}\n{lines[1]}", encoding="utf-8"
    )
    loads.stream_csv_voyage_load(spark, settings)
    (tmp_path / "voyage/week 2.csv").write_text(
        f"{header}\n{lines[2]}", encoding="utf-8"
    )
    os.utime(tmp_path / "voyage/week 2.csv", (10**9, 10**9))
    assert sorted_rows_of(
        loads.stream_csv_voyage_load(spark, settings).select("idviagem")
    ) == [(100,), (101,)]
    assert Warehouse.open(spark, settings.warehouse).read("load_audit").select(
        "rows_read"
    ).collect() == [(1,), (1,)]


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_dedup_keeps_first_file_regardless_of_batch_size_and_mtime(
    spark, tmp_path, monkeypatch, files_per_batch
):
    monkeypatch.setattr(loads, "FILES_PER_BATCH", files_per_batch)
    (tmp_path / "voyage").mkdir()
    for file_no, fee in ((9, "100"), (10, "200")):
        path = tmp_path / f"voyage/{file_no}.csv"
        fields = voyage_record(1, taxa=fee)[2:]
        path.write_text(f"{';'.join(VOYAGE_FEED.columns)}\n{';'.join(fields)}")
        os.utime(path, (10**9 - file_no, 10**9 - file_no))
    facts_df = loads.stream_csv_voyage_load(spark, Settings(landing=str(tmp_path)))
    assert facts_df.select("receita_taxas_eur").collect() == [(86,)]


def test_small_files_are_loaded_without_one_task_per_file(spark, tmp_path):
    sc, num_files = spark.sparkContext, 300
    (tmp_path / "voyage").mkdir()
    for file_no in range(num_files):
        fields = voyage_record(file_no)[2:]
        (tmp_path / f"voyage/{file_no}.csv").write_text(
            f"{';'.join(VOYAGE_FEED.columns)}\n{';'.join(fields)}"
        )

    def get_next_stage_id() -> int:
        return sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId()).first()

    first_stage_id = get_next_stage_id()
    original_conf = spark.conf.getAll
    facts_df = loads.stream_csv_voyage_load(spark, Settings(landing=str(tmp_path)))
    stages = map(
        sc.statusTracker().getStageInfo, range(first_stage_id, get_next_stage_id())
    )
    assert max(stage.numTasks for stage in stages if stage) < num_files / 3
    assert sorted_rows_of(facts_df.select("idviagem")) == sorted_rows_of(
        spark.range(num_files)
    )
    assert spark.conf.getAll == original_conf


def test_repeated_replay_ingests_only_new_source_rows(spark, settings):
    replay_settings = replace(settings, inbox=None)
    data_dir = Path(settings.data)
    for num_voyages in (3, 6, 6):
        datasets.write_harbour(
            data_dir,
            voyage_feed=[voyage_record(record_no) for record_no in range(num_voyages)],
        )
        assert (
            totals.stream_daily_arrivals(spark, replay_settings).first().voyages
            == num_voyages
        )
    for num_identical_fees in (1, 2):
        datasets.write_harbour(
            data_dir, contentores=[], taxas=[(1, 10)] * num_identical_fees
        )
        assert (
            totals.stream_voyage_totals(spark, replay_settings).first().fee_rows
            == num_identical_fees
        )


def test_late_report_for_closed_week_is_counted_and_stored(spark, settings, deliver):
    later_week = MONDAY + timedelta(weeks=3)
    deliver(
        ENRICHMENT_FEED,
        (1, MONDAY, "1", "calmo", "5"),
        (2, later_week, "1", "calmo", "5"),
    )
    conditions.stream_sea_conditions(spark, settings)
    deliver(
        ENRICHMENT_FEED,
        (3, MONDAY + timedelta(6), "1", "tempestade", "5"),
        (4, later_week, "1", "nevoeiro", "5"),
    )
    weekly_df = conditions.stream_sea_conditions(spark, settings)
    assert sorted_rows_of(weekly_df) == [
        (MONDAY, 2, 0, 5, 0.5, 1),
        (later_week, 2, 1, 2, 0.0, 0),
    ]
    assert (
        TableStore(spark, f"{settings.output}/weekly_sea")
        .read(conditions.LATE_REPORTS_TABLE)
        .first()
        .record_no
        == 3
    )


def test_state_partition_count_is_configurable(spark, settings, deliver):
    deliver(VOYAGE_FEED, voyage_record(1))
    totals.stream_daily_arrivals(spark, replace(settings, state_partitions=3))
    assert len(list(Path(settings.output).glob("*/_progress/*/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_monitor_counts_rejected_duplicate_and_late_records_across_batches(
    spark, settings, deliver
):
    # These voyages arrived 28 and 29 days before their records were delivered.
    deliver(
        VOYAGE_FEED,
        voyage_record(1, datachegada="6/5/2024"),
        voyage_record(2, peso="heavy"),
    )
    totals.stream_delivery_monitor(spark, settings)
    next_week = MONDAY + timedelta(7)
    deliver(
        VOYAGE_FEED,
        voyage_record(3, idviagem="2", datachegada="5/5/2024"),
        voyage_record(4, next_week, idviagem="01"),
    )
    monitor_df = totals.stream_delivery_monitor(spark, settings)
    assert sorted_rows_of(monitor_df) == [
        (MONDAY, 3, 1, 0, 2, 1, 29),
        (next_week, 1, 0, 1, 0, 0, None),
    ]


def test_older_sea_report_does_not_overwrite_newer_one(spark, settings, deliver):
    deliver(
        ENRICHMENT_FEED,
        (20, MONDAY, "1", "nevoeiro", "20"),
        (21, MONDAY, "77", "calmo", "1"),
    )
    loads.stream_enrichment_upsert(spark, settings)
    deliver(
        ENRICHMENT_FEED,
        (10, MONDAY, "1", "calmo", "10"),
        (30, MONDAY, "1", "calmo", "far"),
    )
    assert sorted_rows_of(loads.stream_enrichment_upsert(spark, settings)) == [
        (1, None, 20, 20),
        (2, 3, 500, None),
    ]


def test_rebooked_container_adds_weight_but_is_counted_once(spark, settings, deliver):
    deliver(FEES, (1, 9))
    assert totals.stream_voyage_totals(spark, settings).collect() == [(1, 0, 1, 0, 9)]
    deliver(CONTAINERS, (7, 1, 100), (8, 1, None), (7, 999, 5))
    assert totals.stream_voyage_totals(spark, settings).collect() == [(1, 2, 1, 100, 9)]
    deliver(CONTAINERS, (7, 1, 100))
    assert totals.stream_voyage_totals(spark, settings).collect() == [(1, 2, 1, 200, 9)]


def test_join_buffers_unmatched_records_until_they_expire(spark, settings, deliver):
    store = TableStore(spark, settings.output)
    query = pairing.sea_report_pairing().start(settings.inbox, store, follow=True)
    try:
        for i, (days, voyage_id, reported_id) in enumerate(
            [(0, 1, 2), (28, 2, 9), (28, 8, 1), (29, 7, 1), (99, 3, 4)]
        ):
            delivery_date = MONDAY + timedelta(days)
            deliver(
                VOYAGE_FEED, voyage_record(i, delivery_date, idviagem=str(voyage_id))
            )
            deliver(ENRICHMENT_FEED, (i, delivery_date, str(reported_id), "calmo", "5"))
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted_rows_of(
        store.read(pairing.PAIRS.name).select("idviagem", "lag_days")
    ) == [(1, 28), (2, -28)]
    assert sorted_rows_of(
        store.read(pairing.PENDING_RECORDS_TABLE).select("idviagem")
    ) == [(3,), (4,)]


def test_join_retains_state_while_one_feed_lags(spark, settings, deliver):
    deliver(
        VOYAGE_FEED, voyage_record(1, MONDAY), voyage_record(2, MONDAY + timedelta(200))
    )
    assert pairing.stream_feed_enrichment_join(spark, settings).count() == 0
    deliver(ENRICHMENT_FEED, (9, MONDAY, "1", "calmo", "5"))
    assert pairing.stream_feed_enrichment_join(spark, settings).collect() == [
        (1, 9, 1, 0, 2, 5)
    ]
