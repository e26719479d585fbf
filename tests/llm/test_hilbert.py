import random
import zlib
from collections import defaultdict
from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quaystar.llm.hilbert import assign_shards, hilbert_index, write_shards
from quaystar.llm.queries import SHARDS, document_shards
from tests.compare import sort_rows, sorted_rows_of
from tests.datasets import read_columns
from tests.llm import corpus


def rows_by_shard(sharded_df) -> dict[int, list]:
    """Return each shard's rows in slot order, asserting that slots are contiguous and follow the Hilbert curve."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    shard_rows = defaultdict(list)
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(rows))
    for row in rows:
        assert row.slot == len(shard_rows[row.shard])
        shard_rows[row.shard].append(row)
    return shard_rows


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    coordinates = F.array(
        *[
            (F.shiftright("id", axis * bits) % (1 << bits)).cast("int")
            for axis in range(dimensions)
        ]
    )
    curve = sorted(
        spark.range(1 << dimensions * bits)
        .select(hilbert_index(coordinates, dimensions, bits), coordinates)
        .collect()
    )
    assert [index for index, _ in curve] == list(range(len(curve)))
    assert all(
        sum(abs(x - y) for x, y in zip(a, b, strict=True)) == 1
        for (_, a), (_, b) in pairwise(curve)
    )


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    points = spark.range(4096).selectExpr(
        "id AS doc_id", "pow(2, id % 64) AS x", "lpad(id DIV 64, 2, '0') AS y"
    )
    write_shards(assign_shards(points, ["x", "y"], 16), str(tmp_path / "shards"))
    shards = [
        pq.read_table(shard_dir).to_pydict()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert [len(shard["doc_id"]) for shard in shards] == [256] * 16
    for column, filter_value in (("x", 2.0**20), ("y", "40")):
        assert (
            sum(
                min(shard[column]) <= filter_value <= max(shard[column])
                for shard in shards
            )
            == 4
        )


@pytest.mark.parametrize("weight", [None, "bytes"])
def test_shards_are_balanced_despite_nulls_ties_and_skew(spark, spread_out, weight):
    rng = random.Random(0)
    choices = (
        [None, 1, 2, 3],
        [None, "", "en", "舟"],
        [None, date(2024, 1, 1), date(1999, 1, 1)],
        [None, -5, 0, 7, 90],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(667)] + [
        (1, "en", None, 7)
    ] * 334
    df = corpus.with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id int, lang string, day date, bytes int")
    )
    sharded_df = assign_shards(
        df.withColumn("Shard", F.lit("old")), ["lang", "day", "bytes"], 7, weight=weight
    )
    assert sharded_df.columns == [*df.columns, "curve_index", "shard", "slot"]
    shard_rows = rows_by_shard(sharded_df)
    assert sort_rows(
        row[:4] for group in shard_rows.values() for row in group
    ) == sort_rows(rows)
    totals = [
        sum(max(row.bytes or 1, 1) if weight else 1 for row in shard_rows[shard])
        for shard in range(7)
    ]
    assert all(abs(total - sum(totals) / 7) < (90 if weight else 1) for total in totals)


def test_partitioning_does_not_change_result(spark, request):
    df = spark.range(500).selectExpr("id AS doc_id", "id % 3 AS a", "hash(id) % 5 AS b")
    expected = sorted_rows_of(assign_shards(df, ["a", "b"], 4))
    request.getfixturevalue("spread_out")
    assert sorted_rows_of(assign_shards(df.repartition(5), ["a", "b"], 4)) == expected


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards_leaves_empty_shards(spark, count):
    df = spark.range(count).selectExpr("id AS doc_id", "string(NULL) AS lang")
    assert len(rows_by_shard(assign_shards(df, ["lang", "doc_id"], 16))) == count


def test_query_balances_bytes_without_python_workers(spark, sample):
    texts = {
        key: text.encode()
        for key, text in read_columns(sample, "documents", "doc_id", "text")
    }
    sharded_df = document_shards(spark, sample)
    expected = sorted(
        (key, len(text) + 1, zlib.crc32(text), "bytes", None)
        for key, text in texts.items()
    )
    assert (
        sorted_rows_of(
            sharded_df.select("doc_id", "size", "text_crc32", "law", "grown_shard")
        )
        == expected
    )
    shard_rows = rows_by_shard(sharded_df)
    sizes = [row[1] for row in expected]
    assert all(
        abs(sum(row.size for row in shard_rows[shard]) - sum(sizes) / SHARDS)
        < max(sizes)
        for shard in range(SHARDS)
    )
    assert not corpus.uses_python_workers(sharded_df)
