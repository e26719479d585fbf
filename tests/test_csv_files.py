from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from quaystar.model.feeds import ENRICHMENT_FEED, FILE_ARCHIVE, FILE_KINDS, VOYAGE_FEED
from quaystar.model.star import FACT
from quaystar.plans.loading.build import load_csv_folder
from quaystar.plans.staging.feeds import csv_enrichment_scan, csv_voyage_scan
from quaystar.settings import Settings
from quaystar.sources.archive import unpack
from quaystar.sources.csv_files import file_number, read_csv_feed, read_csv_files
from quaystar.sources.parquet import folder_tables
from quaystar.sources.warehouse import Warehouse
from quaystar.streaming.loads import stream_csv_voyage_load
from tests import datasets
from tests.compare import sorted_rows_of


@pytest.fixture(scope="module")
def landing(spark, awkward, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    unpack(
        folder_tables(spark, str(awkward))(FILE_ARCHIVE),
        str(landing_dir),
        FILE_KINDS.values(),
    )
    return landing_dir


def test_files_are_unpacked_byte_for_byte(awkward, landing):
    archived_files = datasets.read_table(awkward, FILE_ARCHIVE.name)
    expected = {
        landing / file["feed"] / f"{file['file_no']}.csv": file["content"].encode()
        for file in archived_files
    }
    assert {path: path.read_bytes() for path in landing.glob("*/*")} == expected


@pytest.mark.parametrize(
    "scan, feed",
    [(csv_voyage_scan, VOYAGE_FEED), (csv_enrichment_scan, ENRICHMENT_FEED)],
)
def test_scans_match_standard_csv_reader(spark, any_data, scan, feed):
    assert sorted_rows_of(scan(spark, any_data)) == datasets.read_archived_records(
        any_data, feed
    )


@pytest.mark.parametrize(
    "feed", [VOYAGE_FEED, ENRICHMENT_FEED], ids=lambda feed: feed.name
)
def test_reads_large_files_split_inside_quoted_fields(
    spark, awkward, landing, configure, feed
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    records_df = read_csv_files(
        spark, str(landing / FILE_KINDS[feed]), feed, small_file_bytes=200
    )
    numbered_df = records_df.select(file_number("file"), "position", *feed.columns)
    assert sorted_rows_of(numbered_df) == datasets.read_archived_records(awkward, feed)


@pytest.mark.parametrize("small_file_bytes", [0, 10**6])
def test_parses_valid_quoting_edge_cases(spark, tmp_path, small_file_bytes):
    long_label = '"",' * 20_000
    lines = [
        "\ufeff",
        '"estado_mar",id_viagem',
        '"a\r\n\r\nb""",1',
        '"""",2',
        '"\r",',
        f'"{long_label}",3',
        '"x\r"',
    ]
    (tmp_path / "sea.csv").write_bytes("\r\n".join(lines).encode())
    records_df = read_csv_files(spark, str(tmp_path), ENRICHMENT_FEED, small_file_bytes)
    assert sorted_rows_of(records_df.select("position", "estado_mar", "id_viagem")) == [
        (1, 'a\r\n\r\nb"', "1"),
        (2, '"', "2"),
        (3, "\r", ""),
        (4, '",' * 20_000, "3"),
        (5, "x\r", ""),
    ]


@pytest.mark.parametrize("small_file_bytes", [0, 10**6])
def test_quote_inside_unquoted_field_is_literal(
    spark, tmp_path, configure, small_file_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "50",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    (tmp_path / "sea.csv").write_text(
        "estado_mar,id_viagem\n" + '40" waves,1\n"two\nlines",2"\ncalmo,3\n' * 20
    )
    records_df = read_csv_files(
        spark, str(tmp_path), ENRICHMENT_FEED, small_file_bytes
    ).orderBy("position")
    expected = [('40" waves', "1"), ("two\nlines", '2"'), ("calmo", "3")] * 20
    assert records_df.select("estado_mar", "id_viagem").collect() == expected


@pytest.mark.parametrize(
    "small_file_bytes, block_bytes", [(10**7, 10**7), (0, 10**7), (0, 20_000)]
)
def test_malformed_quoting_is_handled_consistently_across_file_and_block_sizes(
    spark, tmp_path, configure, small_file_bytes, block_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(block_bytes),
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    def read_malformed_csv(num_filler_lines: int, suffix: str) -> list:
        # Synthetic data with deliberately malformed quoting.
        path = tmp_path / f"{num_filler_lines}-{len(suffix)}.csv"
        path.write_text(
            'id_viagem,estado_mar\n1,calmo\n2,"calmo\n'
            + "3,agitado\n" * num_filler_lines
            + suffix
        )
        return sorted_rows_of(
            read_csv_files(spark, str(path), ENRICHMENT_FEED, small_file_bytes).select(
                "position", "id_viagem"
            )
        )

    assert read_malformed_csv(5000, '4,"calmo\n5,calmo') == [
        (1, "1"),
        (2, "2"),
        (3, "5"),
    ]
    for error_case in ((0, ""), (5000, "5,calmo"), (20_000, '4,"calmo\n5,calmo')):
        with pytest.raises(
            SparkRuntimeException,
            match="record 2 of .* has a quoted field that does not close",
        ):
            read_malformed_csv(*error_case)


def test_files_are_ordered_by_name_then_number(spark, tmp_path):
    names = ["2024-01-02", "2024-01-10", "9", "10"]
    for name in names:
        (tmp_path / f"{name}.csv").write_text(
            f"id_viagem,estado_mar\n1,{name}\n2,{name}\n"
        )
    records_df = read_csv_feed(spark, str(tmp_path), ENRICHMENT_FEED).orderBy(
        "record_no"
    )
    assert records_df.select("estado_mar", "id_viagem").collect() == [
        (name, key) for name in names for key in "12"
    ]


def test_missing_directory_raises_file_not_found(spark, tmp_path):
    for job in (csv_voyage_scan, load_csv_folder):
        with pytest.raises(FileNotFoundError):
            job(spark, Settings(landing=str(tmp_path)))


def test_load_csv_folder_is_idempotent(spark, landing, tmp_path):
    settings = Settings(landing=str(landing), warehouse=str(tmp_path))

    def load_and_collect() -> list:
        load_csv_folder(spark, settings)
        warehouse = Warehouse.open(spark, settings.warehouse)
        rejected_dfs = [
            warehouse.read(f"rejected_{feed.name}").select("file", "position")
            for feed in FILE_KINDS
        ]
        return [sorted_rows_of(df) for df in (warehouse.table(FACT), *rejected_dfs)]

    first_result = load_and_collect()
    assert all(first_result) and load_and_collect() == first_result
