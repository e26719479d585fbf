"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "one",
    "One  TWO",
    "a\x00b c\x0bd\xa0e",
    "🚢 舟 Ünï İ ǅ",
    "x" * 70_000,
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "key",
    "size",
    "digest",
    "node",
    "group",
    "identity",
    "label",
    "place",
    "index",
    "odd.name",
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi tu re sa no vi"
) -> str:
    def gen_word() -> str:
        return "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))

    return " ".join(
        rng.choice(["the", "a", "is", "of"]) if rng.random() < 0.3 else gen_word()
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            random_text(rng, 1)
        ] * rng.randint(0, 1)
    return " ".join(words)


def near_copies(seed: int) -> list[tuple[int, str | None]]:
    """Generate a corpus for testing near-duplicate detection.

    It contains unrelated texts with a shared footer, small clusters of edited copies, one large cluster of
    near-duplicates, a chain of successive edits, exact duplicates and edge cases.
    """
    rng = random.Random(seed)
    footer, frequent, chained = (
        random_text(rng, 60),
        random_text(rng, 150),
        random_text(rng, 200),
    )
    texts = [f"{random_text(rng, rng.randint(0, 40))} {footer}" for _ in range(40)]
    for original in [random_text(rng, rng.randint(20, 300)) for _ in range(20)]:
        texts += [
            apply_random_edits(rng, original, num_edits) for num_edits in (0, 1, 3, 6)
        ]
    texts += [
        apply_random_edits(rng, frequent, rng.randint(1, 3)) for _ in range(70)
    ] + [frequent, frequent.upper()] * 10
    texts += [chained := apply_random_edits(rng, chained, 2) for _ in range(25)]
    long_text = random_text(rng, 30_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        f"{long_text[:20_000]} {random_text(rng, 25_000)}",
        *EDGE_CASE_TEXTS * 2,
    ]
    return list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts, strict=True))


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_at_least(similarity: str) -> Callable[[set, set], bool]:
    threshold = Fraction(similarity)
    return lambda a, b: bool(a and b) and (overlap := len(a & b)) >= threshold * (
        len(a) + len(b) - overlap
    )


def brute_force_components(
    items: dict[int, object], is_linked: Callable[[object, object], bool]
) -> dict[int, tuple]:
    """Map each key to its degree, its connected component's smallest key, and whether it is that smallest key."""
    neighbours = {key: set() for key in items}
    for a, b in combinations(items, 2):
        if is_linked(items[a], items[b]):
            neighbours[a].add(b)
            neighbours[b].add(a)
    component_ids: dict[int, int] = {}
    for root in sorted(items):
        frontier = {root} - component_ids.keys()
        while frontier:
            component_ids.update(dict.fromkeys(frontier, root))
            frontier = (
                set().union(*map(neighbours.get, frontier)) - component_ids.keys()
            )
    return {
        key: (len(neighbours[key]), component_ids[key], component_ids[key] == key)
        for key in items
    }


def collect_components(result_df: DataFrame) -> dict[int, tuple]:
    rows = result_df.collect()
    components = {row[0]: (row.n_links, row.component_id, row.kept) for row in rows}
    assert len(components) == len(rows)
    return components


def uses_python_workers(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def count_comparisons(spark, monkeypatch, module):
    """Patch ``module.compare_in_tiles`` and return an accumulator that counts the pairs compared across all tiles."""
    comparisons = spark.sparkContext.accumulator(0)
    original_compare = module.compare_in_tiles

    def compare_and_count(assignments, members, match, *args, **kwargs):
        def match_and_count(tile, first_block_size):
            comparisons.add(
                first_block_size * (len(tile) - first_block_size % len(tile))
            )
            return match(tile, first_block_size)

        return original_compare(assignments, members, match_and_count, *args, **kwargs)

    monkeypatch.setattr(module, "compare_in_tiles", compare_and_count)
    return comparisons
