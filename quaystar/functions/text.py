"""Normalisation and encoding of names and labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(text: Column | str) -> Column:
    """Normalise a name for comparison: lowercase it and trim trailing spaces. Accents are preserved."""
    return F.lower(F.rtrim(text))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would leave tabs and no-break spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def clean_code(text: Column | str) -> Column:
    """Strip and uppercase a short code without validating it."""
    return F.upper(strip(text))


def encode_labels(
    label: Column | str, substring_codes: Sequence[tuple[str, int]]
) -> Column:
    """Return the code of the first entry in ``substring_codes`` that the lowercased label contains, or null."""
    lowered = F.lower(label)
    return F.coalesce(
        *[
            F.when(lowered.contains(substring), code)
            for substring, code in substring_codes
        ]
    )


def any_longer_than(max_length: int, *columns: str) -> Column:
    """Return whether any column exceeds ``max_length`` code points. Nulls are ignored."""
    return F.greatest(F.lit(0), *[F.length(column) for column in columns]) > max_length
