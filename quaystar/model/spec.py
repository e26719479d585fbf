"""Building blocks for declaring tables, foreign keys and text feeds."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame

_VARCHAR = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: columns with their SQL types, and primary, natural and foreign keys.

    ``varchar(n)`` columns are Spark strings whose length limit is enforced at load time.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    natural_key: tuple[str, ...] = ()
    links: tuple[ForeignKey, ...] = ()

    def max_length(self, column: str) -> int | None:
        """Return the maximum length of ``column`` in characters, or None if it is not a varchar."""
        varchar_match = _VARCHAR.fullmatch(self.columns[column])
        return int(varchar_match[1]) if varchar_match else None

    def spark_type(self, column: str) -> str:
        return "string" if self.max_length(column) else self.columns[column]

    @property
    def text_columns(self) -> list[str]:
        return [
            column for column in self.columns if self.spark_type(column) == "string"
        ]

    @property
    def schema(self) -> str:
        """The table schema as a Spark DDL string."""
        return ", ".join(
            f"{column} {self.spark_type(column)}" for column in self.columns
        )


@dataclass(frozen=True, eq=False)
class ForeignKey:
    """A foreign key. ``role`` distinguishes references to the same parent and prefixes its columns in views."""

    column: str
    parent: Table
    role: str = ""
    required: bool = False


@dataclass(frozen=True, eq=False)
class Feed(Table):
    """A delimited text feed. ``columns`` gives the type that each field must parse to.

    ``rates`` maps decimal fields to the conversion rate they are multiplied by during ingestion.
    """

    separator: str = ","
    rates: Mapping[str, Decimal] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The raw record schema: arrival sequence number, delivery date and every field as a string."""
        return ", ".join(
            [
                "record_no bigint",
                "received_on date",
                *(f"{c} string" for c in self.columns),
            ]
        )


# A callable that returns a table's DataFrame, such as a directory, database or warehouse reader, or ``dict.get``.
TableReader = Callable[[Table], DataFrame]
