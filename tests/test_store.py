import shutil

import pytest
from pyspark.sql import functions as F

from quaystar.model.spec import Table
from quaystar.sources import keyed
from quaystar.sources.store import TableStore
from tests.compare import sorted_rows_of


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "a store of 100%")


def test_transaction_is_atomic(spark, root):
    store = TableStore(spark, root)
    store.save("a", spark.range(2))
    with pytest.raises(ZeroDivisionError), store.change() as txn:
        txn.append("a", spark.range(5))
        txn.append("b", spark.range(5))
        assert txn.read("a").count() == 7
        raise ZeroDivisionError
    reopened = TableStore(spark, root)
    assert (reopened.version, reopened.read("a").count(), "b" in reopened) == (
        1,
        2,
        False,
    )


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, root):
    store = TableStore(spark, root)
    snapshot_df = store.save("a", spark.range(2))
    store.save("a", snapshot_df.selectExpr("id + 10 AS id"))
    assert (sorted_rows_of(snapshot_df), sorted_rows_of(store.read("a"))) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )


def test_stale_writer_fails_on_commit_conflict(spark, root):
    first_writer = TableStore(spark, root)
    second_writer = TableStore(spark, root)
    first_writer.save("a", spark.range(1))
    with pytest.raises(RuntimeError, match="another job"):
        second_writer.save("a", spark.range(9))
    assert TableStore(spark, root).read("a").count() == 1


def test_rewrite_replaces_only_files_with_matching_keys_and_store_is_relocatable(
    spark, root, tmp_path
):
    store = TableStore(spark, root)
    original_files = set(
        store.save(
            "a", spark.range(0, 40, 1, 4).withColumn("value", F.lit(0))
        ).inputFiles()
    )
    with store.change() as txn:
        written = txn.rewrite(
            "a",
            spark.range(12, 13),
            lambda df: df.selectExpr("id", "int(id = 12) AS value"),
        )
    assert (
        written.count == 10
        and len(original_files & set(store.read("a").inputFiles())) == 3
    )
    copied_df = TableStore(spark, str(shutil.copytree(root, tmp_path / "copy"))).read(
        "a"
    )
    assert sorted_rows_of(copied_df) == [(key, int(key == 12)) for key in range(40)]
    assert all("/copy/" in file for file in copied_df.inputFiles())


def test_small_appends_are_compacted(spark, root, monkeypatch):
    monkeypatch.setattr("quaystar.sources.store.MAX_SMALL_FILES", 2)
    store = TableStore(spark, root)
    for key in range(4):
        with store.change() as txn:
            txn.append("a", spark.range(key, key + 1, 1, 1))
    assert (
        sorted_rows_of(store.read("a")) == [(0,), (1,), (2,), (3,)]
        and len(store.read("a").inputFiles()) == 2
    )


def test_keyed_table_accumulates_and_auto_compacts(spark, root, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_REVISIONS", 2)
    totals = keyed.KeyedTable(
        Table("totals", {"id": "bigint", "amount": "bigint"}), key=("id",)
    )
    store = TableStore(spark, root)
    for start in range(4):
        with store.change() as txn:
            totals.accumulate(
                txn, spark.range(start, start + 2).withColumn("amount", F.lit(5))
            )
    assert sorted_rows_of(totals.read(store)) == [
        (0, 5),
        (1, 10),
        (2, 10),
        (3, 10),
        (4, 5),
    ]
    assert len(store.paths("totals")) == 2
