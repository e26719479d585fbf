"""Deterministic pseudo-random values for attributes missing from a source.

Each value is derived from a hash of the dimension member's key. Unlike with ``rand()``, a member
gets the same value across task retries, reruns and batches.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_uniform(salt: str, *key_cols: Column) -> Column:
    """Return a value uniformly distributed over [0, 1). Different salts give independent values."""
    digest = F.md5(
        F.concat_ws(":", F.lit(salt), *[column.cast("string") for column in key_cols])
    )
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / float(16**8)


def hash_choice(values: Sequence[str], salt: str, *key_cols: Column) -> Column:
    """Pick one of ``values`` with equal probability."""
    return F.get(
        F.lit(list(values)),
        F.floor(hash_uniform(salt, *key_cols) * len(values)).cast("int"),
    )


def hash_uniform_between(
    low: float, high: float, decimals: int, salt: str, *key_cols: Column
) -> Column:
    """Return a value uniformly distributed from ``low`` to ``high``, rounded to ``decimals`` places."""
    return F.round(hash_uniform(salt, *key_cols) * (high - low) + low, decimals)
