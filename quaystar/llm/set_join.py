"""Set similarity join: find all texts whose token sets meet a Jaccard threshold while pruning most other pairs.

At threshold t, a set of n tokens can have at most n - ceil(t * n) tokens missing from a similar set. This bound is its
slack. Every step below relies on it, so none introduces false negatives:

1. Each set emits a prefix of its tokens in a fixed order, of length slack + surplus. The prefixes of similar sets
   overlap by at least the smaller set's surplus (Wang, Li and Feng, 2012), so a set that shares fewer prefix tokens
   with all other sets has no match. This prunes most of a corpus while shuffling only a small fraction of its tokens.
2. The remaining sets have their tokens sorted by exact frequency. Similar sets share one of their slack + 1 rarest
   tokens (Chaudhuri, Ganti and Kaushik, 2006), so boilerplate only pairs up texts that contain little else.
3. Sets that share such a token are assigned to groups, with each pair occurring once, and are compared in tiles.
4. Jaccard distance satisfies the triangle inequality. In a large group, all sets within half the maximum distance of
   the group's majority token set therefore match each other, and their links are counted without pairwise comparison.

Identical sets are deduplicated before comparison. Tokens are hashes, and each set is identified by a 128-bit digest.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.llm.arrays import RaggedArray, to_struct_array, text_udf
from quaystar.llm.frames import (
    write_intermediate,
    pack_input_columns,
    unpack_with_results,
)
from quaystar.llm.tiles import (
    TileMatcher,
    assign_node_ids,
    compare_in_tiles,
    connect_in_tiles,
    core_links,
    deduplicate_by_digest,
    with_components,
)
from quaystar.operators.relational import aggregate, join_lookup, project

# Approximate number of tokens per tile block. Each set has a minimum load, which also caps the sets per block.
BLOCK_TOKENS = 131_072
_MIN_LOAD = 256

# Maps each text to its distinct tokens, in ascending order.
TokenSets = Callable[[pa.Array], RaggedArray]


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity of ``parts / whole``, evaluated with integer arithmetic."""

    parts: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def reached(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return overlap * (self.parts + self.whole) >= size_sums * self.parts

    def slack(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * (self.whole - self.parts) // self.whole

    def surplus(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of prefix tokens beyond the slack. Non-decreasing in set size."""
        return np.minimum(self.slack(sizes) // 2 + 3, sizes - self.slack(sizes))

    @property
    def halfway(self) -> JaccardThreshold:
        """The threshold at half the Jaccard distance. Two sets that meet it against the same third set are similar."""
        return JaccardThreshold(self.parts + self.whole, 2 * self.whole)

    @property
    def slack_sql(self) -> str:
        return f"(size * {self.whole - self.parts} DIV {self.whole})"


def link_similar_sets(
    docs: DataFrame,
    key: str,
    text: str,
    tokenize: TokenSets,
    threshold: JaccardThreshold,
    match: TileMatcher,
    partitions: Column | None = None,
    block_tokens: int = BLOCK_TOKENS,
    count_links: bool = True,
) -> DataFrame:
    """Return each row's ``id``, ``identity``, token set ``size``, ``n_links``, ``component_id`` and ``kept`` flag.

    ``match`` finds similar ``tokens`` arrays within a tile. Sets are compared only if they share a value in
    ``partitions``, an array derived from ``size``. Empty sets never match. If ``count_links`` is false, ``n_links`` is
    omitted and sets already known to be connected are not compared.
    """
    texts = project(docs, identity=_row_identity(key, text), text=F.col(text))
    summaries = write_intermediate(
        _summarise_sets(texts, tokenize, threshold), "set-outlines"
    ).rows
    rows = project(
        summaries, "identity", "size", "digest", "most_private", id="identity.id"
    )
    distinct = deduplicate_by_digest(
        rows, **{name: F.min(name) for name in ("identity", "size", "most_private")}
    )
    counts = distinct.withColumn("owner", F.xxhash64("digest")).join(
        _count_unshared_tokens(summaries), "owner", "left"
    )
    flagged = counts.withColumn(
        "hopeful", F.expr("coalesce(private, 0) <= most_private")
    )
    nodes = assign_node_ids(
        flagged.where("hopeful OR copies > 1").drop("owner", "private", "most_private")
    )
    candidates = write_intermediate(
        _compute_node_tokens(texts, nodes.where("hopeful"), tokenize), "sets"
    ).rows
    postings = write_intermediate(
        _build_prefix_postings(candidates, threshold, partitions), "set-postings"
    ).rows
    assignments = write_intermediate(
        _assign_comparison_groups(postings), "set-seats"
    ).rows
    if count_links:
        return with_components(
            rows,
            nodes,
            _count_links(assignments, candidates, threshold, match, block_tokens),
        )
    links = connect_in_tiles(assignments, candidates.drop("size"), match, block_tokens)
    return with_components(rows, nodes, links).drop("n_links")


def select_component_columns(linked: DataFrame, key: str, size: str) -> DataFrame:
    """Select the output columns of :func:`link_similar_sets`, aliasing the id and set size to ``key`` and ``size``."""
    return linked.select(
        F.col("id").alias(key),
        F.col("size").alias(size),
        "component_id",
        "n_links",
        "kept",
    )


def deduplicate_documents(
    docs: DataFrame, key: str, text: str, linked: DataFrame
) -> DataFrame:
    """Return the original rows that :func:`link_similar_sets` marks as kept, deduplicated by key and text."""
    rows = docs.select(pack_input_columns(), _row_identity(key, text).alias("identity"))
    duplicates = linked.where("NOT kept").select("identity").hint("shuffle_hash")
    return unpack_with_results(
        rows.join(duplicates, "identity", "left_anti").dropDuplicates(["identity"])
    )


def _row_identity(key: str, text: str) -> Column:
    """Build a composite key from the key and text hash to distinguish rows with null or duplicate keys."""
    return F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"))


def _summarise_sets(
    texts: DataFrame, tokenize: TokenSets, threshold: JaccardThreshold
) -> DataFrame:
    """Compute each set's ``size``, ``digest`` and prefix tokens (``shown``).

    ``most_private`` is the maximum number of unshared prefix tokens a set can have and still match another set.
    """

    def summarise(batch: pa.Array) -> pa.StructArray:
        sets = tokenize(batch)
        digests = pa.array(
            [
                xxhash.xxh3_128_digest(row.tobytes()) if len(row) else None
                for row in sets
            ],
            pa.binary(),
        )
        slack = threshold.slack(sets.sizes)
        prefixes = sets.heads(slack + threshold.surplus(sets.sizes))
        min_match_size = sets.sizes - slack
        max_unshared = prefixes.sizes - threshold.surplus(min_match_size)
        return to_struct_array(
            size=sets.sizes,
            digest=digests,
            shown=prefixes.to_arrow(),
            most_private=max_unshared,
        )

    summary = text_udf(
        summarise,
        "size bigint, digest binary, shown array<bigint>, most_private bigint",
    )("text")
    return project(texts, "identity", outlines=summary).select("identity", "outlines.*")


def _count_unshared_tokens(outlines: DataFrame) -> DataFrame:
    """Count the prefix tokens of each set (``owner``) that appear in no other set's prefix."""
    tokens = project(outlines, owner=F.xxhash64("digest"), shown="shown").selectExpr(
        "owner", "explode(shown) AS token"
    )
    unshared = aggregate(tokens, "token", first="min(owner)", last="max(owner)").where(
        "first = last"
    )
    return aggregate(unshared, F.col("first").alias("owner"), private="count(*)")


def _compute_node_tokens(
    texts: DataFrame, nodes: DataFrame, tokenize: TokenSets
) -> DataFrame:
    """Recompute the ``tokens`` of each ``node``. Shuffling the texts is cheaper than materialising every token set."""
    node_lookup = nodes.select("identity", "node", "copies", "size").hint(
        "shuffle_hash"
    )
    tokens = text_udf(lambda batch: tokenize(batch).to_arrow(), "array<bigint>")("text")
    return project(
        texts.join(node_lookup, "identity").distinct(),
        "node",
        "copies",
        "size",
        tokens=tokens,
    )


def _build_prefix_postings(
    members: DataFrame, threshold: JaccardThreshold, partitions: Column | None
) -> DataFrame:
    """Emit a ``bucket`` for each of a node's slack + 1 rarest tokens that also occurs in another node.

    The smaller set in a matching pair can use only about half its slack. ``can_host`` flags nodes with enough shared
    tokens to be that smaller set.
    """
    tokens = project(members, "node", "size", token=F.explode("tokens"))
    shared = join_lookup(
        tokens,
        aggregate(tokens, "token", sets="count(*)").where("sets > 1"),
        ["token"],
        "inner",
    )
    by_frequency = "sort_array(collect_list(struct(sets, token)))"
    ranked = aggregate(shared, "node", "size", shared="count(*)", ranked=by_frequency)
    prefix_sql = f"slice(ranked.token, 1, int(greatest({threshold.slack_sql} + 1 - (size - shared), 0)))"
    can_be_smaller = threshold.reached(F.col("shared"), 2 * F.col("size"))
    postings = project(
        ranked, "node", "size", can_host=can_be_smaller, bucket=f"explode({prefix_sql})"
    )
    if partitions is None:
        return postings
    by_partition = postings.withColumn("part", F.explode(partitions))
    return by_partition.withColumn("bucket", F.xxhash64("bucket", "part")).drop("part")


def _assign_comparison_groups(postings: DataFrame) -> DataFrame:
    """Assign nodes to groups so that each candidate pair sharing a bucket is compared exactly once.

    Near-duplicates share many buckets, so shuffling their sets to every bucket would replicate them many times.
    Instead, each node is a ``resident`` of one primary group (``home``), keyed by the minimum node id in its largest
    bucket, and is replicated to the lower-id groups that have a resident in one of its buckets. Nodes without
    ``can_host`` have no primary group and are replicated to all such groups regardless of id, so pages that share only
    a template are never compared.
    """
    buckets = aggregate(postings, "bucket", nodes="count(*)", lowest="min(node)").where(
        "nodes > 1"
    )
    shared = join_lookup(postings, buckets, ["bucket"], "inner")
    primary_group_sql = "min_by(lowest, struct(-nodes, lowest)) FILTER (WHERE can_host)"
    nodes = aggregate(
        shared, "node", "size", home=primary_group_sql, buckets="collect_list(bucket)"
    )
    exploded = project(
        write_intermediate(nodes, "set-homes").rows,
        "node",
        "size",
        "home",
        bucket="explode(buckets)",
    )
    bucket_groups = project(
        exploded.where("home IS NOT NULL"), "bucket", group="home"
    ).distinct()
    assigned = exploded.join(bucket_groups, "bucket").where(
        "home IS NULL OR group <= home"
    )
    return project(
        assigned,
        "group",
        "node",
        resident="group <=> home",
        load=f"greatest(size, {_MIN_LOAD})",
    ).distinct()


def _count_links(
    seats: DataFrame,
    members: DataFrame,
    threshold: JaccardThreshold,
    match: TileMatcher,
    block_tokens: int,
) -> DataFrame:
    """Count all links within the comparison groups, skipping comparisons between core nodes in multi-block groups."""
    primary = seats.where("resident")
    sets = members.drop("size")
    group_sizes = aggregate(primary, "group", nodes="count(*)", load="sum(load)")
    large_groups = group_sizes.where(F.col("load") > block_tokens).drop("load")
    skewed = write_intermediate(
        join_lookup(primary.select("group", "node"), large_groups, ["group"], "inner"),
        "crowds",
    )
    if not skewed.count:
        return compare_in_tiles(seats, sets, match, block_tokens)
    cores = write_intermediate(
        _find_cores(members.join(skewed.rows, "node"), threshold), "cores"
    ).rows
    core_flags = project(cores, "node", group="core", in_core="true")
    flagged = write_intermediate(
        seats.join(core_flags, ["group", "node"], "left"), "marked-seats"
    ).rows
    pairwise_links = compare_in_tiles(
        flagged, sets, match, block_tokens, joined="in_core IS NOT NULL"
    )
    return pairwise_links.unionByName(core_links(cores))


def _find_cores(group_members: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Find the nodes close to their group's centre: the set of tokens present in most of its primary members."""
    tokens = project(
        group_members,
        "group",
        "nodes",
        "node",
        "copies",
        "size",
        token="explode(tokens)",
    )
    token_counts = aggregate(tokens, "group", "nodes", "token", sets="count(*)")
    centres = write_intermediate(
        token_counts.where("2 * sets > nodes").select("group", "token"), "centres"
    ).rows
    overlaps = aggregate(
        tokens.join(centres, ["group", "token"]),
        "group",
        "node",
        "copies",
        "size",
        overlap="count(*)",
    )
    with_centre_size = join_lookup(
        overlaps,
        aggregate(centres, "group", centre_size="count(*)"),
        ["group"],
        "inner",
    )
    is_core = threshold.halfway.reached(
        F.col("overlap"), F.col("size") + F.col("centre_size")
    )
    return project(with_centre_size.where(is_core), "node", "copies", core="group")
