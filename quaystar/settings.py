"""Deployment settings, configured through command-line options or ``QUAYSTAR_*`` environment variables."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from dataclasses import Field, dataclass, field, fields
from datetime import date
from typing import Any

from quaystar.model.operational import HOME_PORT
from quaystar.sources.jdbc import Database


class MissingSetting(ValueError):
    """Raised when a job requires a location that is not configured."""


def _setting_field(
    description: str, default: Any = None, parse: Callable[[str], Any] = str
) -> Any:
    return field(default=default, metadata={"purpose": description, "parse": parse})


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false", "1", "0"):
        raise ValueError(f"expected true or false, not {text!r}")
    return text.lower() in ("true", "1")


@dataclass(frozen=True, kw_only=True)
class Rules:
    """Options that control how loads filter and process rows."""

    home_port: str = _setting_field(
        "city of the port whose arrivals are loaded", HOME_PORT
    )
    status_collation: str | None = _setting_field(
        "match the status under a collation such as UNICODE_CI_AI"
    )
    strict: bool = _setting_field(
        "fail on the first faulty input instead of quarantining it", False, _parse_bool
    )
    key_floor: int | None = _setting_field(
        "number the feed's new members above this id", parse=int
    )


@dataclass(frozen=True, kw_only=True)
class Settings(Rules):
    """Load rules plus input and output locations. Jobs write to scratch storage if no destination is configured."""

    data: str | None = _setting_field(
        "folder of <table>.parquet inputs; the default for every input below"
    )
    source: str | None = _setting_field(
        "folder of the operational tables, unless MYSQL_* names a database"
    )
    export: str | None = _setting_field(
        "folder of an exported warehouse, from which a new one starts"
    )
    voyage_feed: str | None = _setting_field(
        "voyage feed: a CSV file or folder, or a .parquet table of records"
    )
    enrichment_feed: str | None = _setting_field("enrichment feed, in the same forms")
    landing: str | None = _setting_field(
        "folder with voyage/ and enrichment/ folders of CSV files"
    )
    inbox: str | None = _setting_field(
        "folder with one folder per table that streaming jobs watch"
    )
    follow: bool = _setting_field(
        "keep watching the inbox instead of stopping when it is drained",
        False,
        _parse_bool,
    )
    state_partitions: int | None = _setting_field(
        "partitions of a new stream's state, which it keeps for life", parse=int
    )
    sync: bool = _setting_field(
        "when publishing, also update and delete rows of the relational copy",
        False,
        _parse_bool,
    )
    delivery: date | None = _setting_field(
        "day of the voyage delivery to withdraw", parse=date.fromisoformat
    )
    warehouse: str | None = _setting_field("folder of the warehouse")
    output: str | None = _setting_field(
        "folder for the tables that reports and other jobs keep"
    )

    source_db: Database | None = None
    target_db: Database | None = None

    @classmethod
    def options(cls) -> list[Field]:
        """Return the settings that can be parsed from strings."""
        return [option for option in fields(cls) if option.metadata]

    @classmethod
    def from_env(
        cls, env: Mapping[str, str] = os.environ, **overrides: Any
    ) -> Settings:
        """Read ``QUAYSTAR_*``, the operational database's ``MYSQL_*`` and the relational target's ``MSSQL_*``."""
        values = {
            option.name: option.metadata["parse"](raw_value)
            for option in cls.options()
            if (raw_value := env.get(f"QUAYSTAR_{option.name.upper()}"))
        }
        databases = {
            "source_db": Database.from_env("MYSQL", env),
            "target_db": Database.from_env("MSSQL", env),
        }
        return cls(**{**values, **databases, **overrides})


DEFAULT_RULES = Rules()
