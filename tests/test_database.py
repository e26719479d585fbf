"""Test the JDBC jobs against an in-process database. Hosts, users and passwords are dummy values."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from quaystar.model.operational import FEES
from quaystar.model.spec import Table
from quaystar.model.star import D_DATE, D_LOCATION
from quaystar.operators.validation import conform_to_schema
from quaystar.plans.reports.growth import growth_forecast
from quaystar.plans.staging.extract import voyage_extract
from quaystar.settings import Settings
from quaystar.sources.jdbc import Database, sandbox
from tests.compare import sorted_rows_of


@pytest.fixture
def database(spark):
    with sandbox(spark) as db:
        yield db


def test_connection_settings_load_from_env_and_hide_password():
    env = {
        "MYSQL_HOST": "db.example",
        "MYSQL_DB": "port",
        "MYSQL_USER": "loader",
        "MYSQL_PWD": "not-a-secret",
    }
    settings = Settings.from_env(env | {"MSSQL_DB": "star", "MSSQL_PORT": "1444"})
    assert settings.source_db.url.startswith("jdbc:mysql://db.example:3306/port?")
    assert settings.source_db.password == "not-a-secret" and "not-a-secret" not in repr(
        settings
    )
    assert settings.target_db == Database(
        "jdbc:sqlserver://localhost:1444;databaseName=star", None, None
    )
    assert Settings.from_env({}).source_db is None


def test_ddl_text_columns_hold_512_characters_in_each_dialect():
    assert "cidade VARCHAR(512)" in Database("jdbc:mysql://db.example/star").ddl(
        D_LOCATION
    )
    assert "cidade NVARCHAR(1024)" in Database("jdbc:sqlserver://db.example").ddl(
        D_LOCATION
    )


@pytest.mark.parametrize(
    "product, clause", [("sqlserver", "IDENTITY(1,1)"), ("mysql", "AUTO_INCREMENT")]
)
def test_date_dimension_ddl_supports_identity_key_in_each_dialect(product, clause):
    statement = Database(f"jdbc:{product}://db.example").ddl(D_DATE, identity=True)
    assert statement.startswith(
        f"CREATE TABLE d_tempo (idtempo BIGINT NOT NULL {clause}, datacompleta DATE,"
    )


def test_partitions_are_balanced_and_complete_with_outlier_and_null_keys(
    spark, database
):
    keys = [*range(10**8, 10**8 + 4000), -(2**63), 2**63 - 1, None, None]
    database.create_table(spark, FEES, constraints=False)
    database.append(
        spark.createDataFrame([(key, None) for key in keys], FEES.schema), FEES.name
    )
    predicates = database.pieces(
        spark, FEES.name, "viagem_idviagem", rows_per_piece=2000
    )
    sizes = [
        database.read_query(spark, "SELECT * FROM taxas", [predicate]).count()
        for predicate in predicates
    ]
    assert sum(sizes) == len(keys) and sizes == pytest.approx([2003, 2003], abs=5)


@pytest.mark.parametrize("hot_voyage", [7, None])
def test_skewed_voyage_key_is_split_across_partitions(
    spark, database, monkeypatch, hot_voyage
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    voyage_id = F.when(F.col("id") < 4000, F.lit(hot_voyage)).otherwise(F.col("id"))
    fees_df = spark.range(8000).select(
        voyage_id.alias("viagem_idviagem"), F.expr("nullif(id, 3) * 0.25 AS valor")
    )
    database.create_table(spark, FEES, constraints=False)
    database.append(fees_df, FEES.name)
    actual_df = database.read_table(spark, FEES, rows_per_piece=1000)
    assert sorted_rows_of(actual_df) == sorted_rows_of(fees_df)
    assert (
        max(
            size
            for _, size in actual_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1100
    )


def test_timestamp_ntz_is_independent_of_jvm_time_zone(spark, database):
    table = Table("clock", {"id": "bigint", "moment": "timestamp_ntz"}, key="id")
    timestamps = ["2024-07-01 10:00:00", "2024-10-27 00:30:00", "2024-10-27 01:30:00"]
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("Europe/Lisbon"))
    try:
        database.create_table(spark, table)
        database.execute(spark, f"INSERT INTO clock VALUES (0, '{timestamps[0]}')")
        input_df = spark.createDataFrame(
            list(enumerate(timestamps))[1:], "id bigint, moment string"
        )
        database.append(conform_to_schema(input_df, table), table.name)
        actual = sorted_rows_of(
            database.read_table(spark, table).selectExpr("id", "string(moment)")
        )
    finally:
        timezone_cls.setDefault(original_timezone)
    assert actual == list(enumerate(timestamps))
