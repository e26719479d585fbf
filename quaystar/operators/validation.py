"""Schema enforcement: parse text feeds, report validation errors and validate rows on write."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.functions import parsing
from quaystar.model.spec import Feed, Table


class RejectedInput(ValueError):
    """Raised when a strict job encounters rows that would otherwise be quarantined."""


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select, order and cast columns to match the table's schema. Missing columns become null.

    Decimals are rounded to their scale. As in a relational database, a numeric overflow or a string
    over its length limit fails the job, whether or not the session is in ANSI mode.
    """
    source_types = dict(df.dtypes)

    def cast_sql(column: str) -> str:
        target_type = table.spark_type(column)
        if column not in source_types:
            return f"CAST(NULL AS {target_type})"
        if source_types[column] == table.columns[column]:
            return column
        message = (
            f"a value of {table.name}.{column} does not fit {table.columns[column]}"
        )
        return f"if({_type_violation_sql(table, column)}, raise_error('{message}'), try_cast({column} AS {target_type}))"

    return df.selectExpr(
        *[f"{cast_sql(column)} AS {column}" for column in table.columns]
    )


def violates_schema(table: Table, *columns: str) -> Column:
    """Return a predicate that is true where :func:`conform_to_schema` would reject any of these columns' values."""
    return F.expr(
        " OR ".join(
            ["false", *(_type_violation_sql(table, column) for column in columns)]
        )
    )


def _type_violation_sql(table: Table, column: str) -> str:
    if max_length := table.max_length(column):
        return f"({column} IS NOT NULL AND length({column}) > {max_length})"
    return f"({column} IS NOT NULL AND try_cast({column} AS {table.columns[column]}) IS NULL)"


def parse_field(feed: Feed, field: str) -> Column:
    """Parse a raw numeric or date field, returning null if it is missing, malformed or out of range."""
    sql_type = feed.columns[field]
    raw_value = F.col(field)
    if sql_type == "date":
        return parsing.day_first_date(raw_value)
    if sql_type.startswith("decimal"):
        return parsing.parse_decimal(raw_value, sql_type, feed.rates.get(field))
    return parsing.integer(raw_value, sql_type)


@cache
def _converted_fields(feed: Feed) -> list[Column]:
    """Parse rate-converted fields separately, as their loop would prevent code generation for the other parsers."""
    return [
        parse_field(feed, field).alias(f"converted_{field}") for field in feed.rates
    ]


@cache
def _parsed_fields(feed: Feed) -> Column:
    values = [
        (
            F.col(f"converted_{field}")
            if field in feed.rates
            else parse_field(feed, field)
        ).alias(field)
        for field in feed.columns
        if field not in feed.text_columns
    ]
    return F.inline(F.array(F.struct(*values)))


def _invalid_field_sql(feed: Feed, field: str) -> str:
    if field not in feed.text_columns:
        return f"{field} IS NULL"
    return (
        f"length({field}) > {max_length}"
        if (max_length := feed.max_length(field))
        else "false"
    )


def parse_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse raw fields into typed columns, replacing null strings with empty ones. Other columns pass through.

    Adds ``sound``, which is true if every field passes its format and size checks, and ``raw``, a struct
    of the original values.
    """
    passthrough = [column for column in records.columns if column not in feed.columns]
    text_fields = [
        F.expr(f"coalesce({field}, '') AS {field}") for field in feed.text_columns
    ]
    raw = F.expr(f"struct({', '.join(feed.columns)}) AS raw")
    invalid_sql = " OR ".join(_invalid_field_sql(feed, field) for field in feed.columns)
    # Emit the parsed values and validity flag from single-element generators. Otherwise the optimiser would inline
    # the parsers into every downstream filter and re-evaluate them there.
    typed = records.select("*", *_converted_fields(feed)).select(
        *passthrough, raw, *text_fields, _parsed_fields(feed)
    )
    return typed.selectExpr(
        *passthrough,
        "raw",
        *feed.columns,
        f"explode(array(NOT ({invalid_sql}))) AS sound",
    )


def get_valid_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse records and return those that pass all format and size checks."""
    return parse_records(records, feed).where("sound").drop("sound", "raw")


def faults(feed: Feed) -> Column:
    """Return an array of a parsed record's validation errors: ``column_name``, raw ``value`` and ``problem``.

    The problem is ``missing`` for an empty number or date, ``too_big`` for a string or well-formed number
    that exceeds its limit, and otherwise ``malformed``.
    """

    def error_type_sql(field: str) -> str:
        if field in feed.text_columns:
            return "'too_big'"
        sql_type = feed.columns[field]
        pattern = (
            parsing.DECIMAL_PATTERN
            if sql_type.startswith("decimal")
            else parsing.INTEGER_PATTERN
        )
        overflow_clause = (
            ""
            if sql_type == "date"
            else f"WHEN raw.{field} RLIKE r'{pattern}' THEN 'too_big'"
        )
        return f"CASE WHEN coalesce(raw.{field}, '') = '' THEN 'missing' {overflow_clause} ELSE 'malformed' END"

    def field_error_sql(field: str) -> str:
        details = f"struct('{field}' AS column_name, raw.{field} AS value, {error_type_sql(field)} AS problem)"
        return f"CASE WHEN {_invalid_field_sql(feed, field)} THEN {details} END"

    return F.expr(
        f"array_compact(array({', '.join(map(field_error_sql, feed.columns))}))"
    )


def get_rejected_records(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid parsed records with their source location, raw fields and ``faults``.

    Records read from a table have a null ``file``, and their ``position`` is their record number.
    """
    is_file_source = "file" in parsed.columns
    lineage_columns = (
        ["file", "position"]
        if is_file_source
        else ["string(NULL) AS file", "record_no AS position"]
    )
    invalid = parsed.where("NOT sound").withColumn("faults", faults(feed))
    return invalid.selectExpr(
        "record_no", "received_on", *lineage_columns, "raw.*", "faults"
    )


def require_no_rejects(rejected: DataFrame, source_name: str) -> None:
    """Raise :class:`RejectedInput` with the row count and an example if ``rejected`` is not empty."""
    if count := rejected.count():
        raise RejectedInput(
            f"{count} rows of {source_name} were rejected, such as {rejected.first().asDict(True)}"
        )
