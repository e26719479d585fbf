from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaystar.functions import dates, draws, parsing, text
from quaystar.model.feeds import EURO_RATE, SEA_STATE_LABELS


def assert_function_outputs(spark, function, cases: dict) -> None:
    df = spark.createDataFrame([(value,) for value in cases], "value string")
    assert dict(df.select("value", function(F.col("value"))).collect()) == cases


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_parses_integers(spark, either_ansi_mode):
    valid = {
        " 7 ": 7,
        "007": 7,
        "+7": 7,
        "-0": 0,
        "0" * 40 + "1": 1,
        "-2147483648": -(2**31),
    }
    invalid = dict.fromkeys(
        ["7.0", "", " ", "\t7", "7\n", "1 2", "٧", "1e3", "+", "2147483648", None]
    )
    assert_function_outputs(
        spark, lambda value: parsing.integer(value, "int"), valid | invalid
    )


def test_parses_decimals(spark, either_ansi_mode):
    valid = {
        " 12,5 ": "12.5",
        ",75": "0.8",
        "120,": "120",
        "1e3": "1000",
        "-0,05": "-0.1",
        "0,04999": "0",
    }
    edge_cases = {
        "999999999,94": "999999999.9",
        "1e-999999999": "0",
        "0e99999999999": "0",
    }
    invalid = [
        "1.234,5",
        "NaN",
        "inf",
        ",",
        "e3",
        "1e",
        "12,5 kg",
        "1d",
        "999999999,95",
        "1e2147483647",
        None,
    ]
    expected = {
        value: Decimal(number) for value, number in (valid | edge_cases).items()
    } | dict.fromkeys(invalid)
    assert_function_outputs(
        spark, lambda value: parsing.parse_decimal(value, "decimal(10,1)"), expected
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**10), 10**10, places=12), min_size=50, max_size=50))
def test_fees_are_converted_exactly_and_rounded_once(spark, fees):
    fees = [*fees, Decimal("1.25"), Decimal("-0.75"), Decimal("1.2499999999999999")]
    expected = {
        str(fee)
        .replace(".", ","): (fee * EURO_RATE)
        .quantize(Decimal("0.01"), ROUND_HALF_UP)
        for fee in fees
    }
    assert_function_outputs(
        spark,
        lambda value: parsing.parse_decimal(value, "decimal(12,2)", EURO_RATE),
        expected,
    )


def test_arbitrary_precision_fees_round_correctly_at_half_cent_boundaries(
    spark, either_ansi_mode
):
    with localcontext(prec=400):
        fees = [
            f"1.24{'9' * 23}",
            f"1.25{'0' * 60}",
            f"{'0' * 50}7",
            f"0.{'0' * 30}125e31",
            f"{'9' * 30}e-60",
            "5813954e-9",
        ]
        for half_cent in ("0.005", "-3.335", "9999999999.985"):
            for scale in (18, 22, 30, 200):
                boundary = (Decimal(half_cent) / EURO_RATE).quantize(
                    Decimal(10) ** -scale
                )
                fees += [
                    f"{boundary + step * Decimal(10) ** -scale:{fmt}}"
                    for step in (-1, 1)
                    for fmt in "fe"
                ]
        expected = {
            fee: (Decimal(fee) * EURO_RATE).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for fee in fees
        }
    overflow_cases = dict.fromkeys(["9" * 30, "9" * 60, f"11627906976.74{'0' * 30}"])
    assert_function_outputs(
        spark,
        lambda value: parsing.parse_decimal(value, "decimal(12,2)", EURO_RATE),
        expected | overflow_cases,
    )


def test_parses_day_first_dates(spark, either_ansi_mode):
    valid = {
        "1/2/2024": date(2024, 2, 1),
        "01/02/2024": date(2024, 2, 1),
        "29/2/2000": date(2000, 2, 29),
    }
    invalid = [
        "31/02/2024",
        "29/2/1500",
        "01/02/24",
        "01/02/2024 10:00",
        "1/2/2024\n",
        "2024-02-01",
        "1/1/0000",
        "",
    ]
    assert_function_outputs(
        spark, parsing.day_first_date, valid | dict.fromkeys(invalid)
    )


def test_elapsed_hours_are_truncated_and_ignore_daylight_saving(spark):
    cases = [
        ("2024-01-01 10:30:00", "2024-01-01 12:29:00", 1),
        ("2024-01-01 12:29:00", "2024-01-01 10:30:00", -1),
        ("2018-11-03 23:30:00", "2018-11-04 00:30:00", 1),
        ("2024-01-01", "2024-01-03", 48),
        (None, "2024-01-01", None),
    ]
    df = spark.createDataFrame(cases, "start string, end string, hours bigint")
    assert (
        df.where(
            ~dates.elapsed_hours("start", "end").eqNullSafe(F.col("hours"))
        ).collect()
        == []
    )


def test_calendar_columns_at_half_year_boundary(spark):
    df = spark.createDataFrame([(date(2024, 6, 30),), (date(2024, 7, 1),)], "day date")
    assert df.select(*dates.calendar_columns("day").values()).collect() == [
        (30, 6, 2024, 2, 1),
        (1, 7, 2024, 3, 2),
    ]


def test_clean_code_trims_whitespace_and_uppercases(spark):
    assert_function_outputs(
        spark,
        text.clean_code,
        {"\tm\xa0": "M", " não diz\n": "NÃO DIZ", "  ": "", None: None},
    )


def test_fold_normalizes_only_case_and_trailing_spaces(spark):
    assert_function_outputs(
        spark, text.fold, {"ÉVORA  ": "évora", " Vigo": " vigo", "Vigo\xa0": "vigo\xa0"}
    )


def test_encode_labels_uses_first_matching_sea_state_in_list_order(spark):
    known = {
        "Muito Calmo": 1,
        "pouco calmo": 2,
        "moderado a calmo": 2,
        "muito  calmo": 2,
        "Tempestade": 5,
    }
    assert_function_outputs(
        spark,
        lambda label: text.encode_labels(label, SEA_STATE_LABELS),
        known | dict.fromkeys(["", "névoa", None]),
    )


def test_hash_based_values_are_uniform_and_deterministic_per_key(spark):
    def generate_rows(ids_df):
        key = F.col("id")
        return ids_df.select(
            "id",
            draws.hash_choice("MF", "a", key),
            draws.hash_uniform_between(70, 400, 1, "b", key),
        ).collect()

    rows = generate_rows(spark.range(10_000))
    _, sexes, sizes = zip(*rows, strict=True)
    assert abs(sexes.count("M") - 5000) < 250 and set(sexes) == {"M", "F"}
    assert (
        70 <= min(sizes) < 71
        and 399 < max(sizes) <= 400
        and abs(sum(sizes) / len(sizes) - 235) < 4
    )
    assert set(generate_rows(spark.range(0, 10_000, 7).repartition(3))) <= set(rows)
