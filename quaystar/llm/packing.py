"""Pack documents into variable-length training sequences, minimising padding and avoiding unnecessary splits.

Uses best-fit decreasing with variable bin sizes and costs (Crainic et al., "Efficient lower bounds and heuristics for
the variable cost and size bin packing problem", 2011). Pieces are assigned longest first to the open sequence with the
tightest fit. If none has room, a new sequence is opened at the length with the lowest cost per token that fits the
piece. Finally, each sequence is shrunk to the cheapest length that fits its contents.

Pieces are randomly assigned to batches of bounded size, and each batch is packed in a Spark task. Each batch is a
representative sample of the length distribution, so the result is almost as dense as packing the whole dataset at once.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystar.execution import stage
from quaystar.operators.ordered import number_rows
from quaystar.operators.relational import aggregate, project


def sequence_cost(length: int) -> float:
    """Estimate a sequence's training cost in tokens: fixed overhead, token count and a quadratic attention term."""
    return 64 + length + length**2 / 65_536


SEQUENCE_COSTS = {
    length: sequence_cost(length) for length in (512, 1_024, 2_048, 4_096, 8_192)
}
PIECES_PER_BATCH = 20_000


def pack_documents(
    docs: DataFrame,
    length: str = "n_tokens",
    key: str = "doc_id",
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    lot_pieces: int = PIECES_PER_BATCH,
) -> DataFrame:
    """Pack documents into sequences of the lengths listed in ``costs``, returning one row per document piece.

    The columns are ``key``, ``piece``, ``piece_start`` (offset in the document), ``piece_length``, ``sequence_id``,
    ``sequence_offset``, ``sequence_length`` and ``sequence_used``. Sequence ids are unique but not consecutive.

    Only documents that exceed the maximum sequence length are split, into full sequences and a remainder. A document
    with a null or non-positive ``length`` yields one zero-length piece with no sequence. Rows with null or duplicate
    keys are packed normally. Ties on length are broken by a hash of the key, so the result is independent of
    partitioning.
    """
    if not costs or min(costs) < 1 or lot_pieces < 1:
        raise ValueError("sequence lengths and the size of a lot must be positive")
    max_len, cost_by_length = max(costs), dict(costs)
    pieces = number_rows(
        _split_documents(docs, length, key, max_len),
        ["draw", "key", "piece", "size", "copy"],
        "place",
    )
    batches = project(
        pieces, "key", "piece", "size", "place", lot=f"(place - 1) DIV {lot_pieces}"
    )

    def pack_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("size", "descending"), ("place", "ascending")])
        sizes = np.asarray(batch["size"])
        assignments = np.array(
            best_fit(sizes[sizes > 0].tolist(), cost_by_length), np.int64
        ).reshape(-1, 4)
        for name, values in zip(("bin", "offset", "capacity", "used"), assignments.T):
            batch = batch.append_column(
                name, pa.array(np.resize(values, len(sizes)), mask=sizes == 0)
            )
        return batch

    schema = batches.selectExpr(
        "*", "0L AS bin", "0L AS offset", "0L AS capacity", "0L AS used"
    ).schema.toNullable()
    return project(
        batches.groupBy("lot").applyInArrow(pack_batch, schema),
        **{key: "key"},
        piece="piece",
        piece_start=f"piece * {max_len}L",
        piece_length="size",
        sequence_id=f"lot * {lot_pieces} + bin",
        sequence_offset="int(offset)",
        sequence_length="int(capacity)",
        sequence_used="int(used)",
    )


def _split_documents(docs: DataFrame, length: str, key: str, max_len: int) -> DataFrame:
    """Return one row per ``piece`` with its ``size``, hash sort key (``draw``) and duplicate tie-breaker (``copy``)."""
    n_tokens = F.greatest(F.col(length).cast("bigint"), F.lit(0))
    sizes = stage(
        project(
            docs, key=F.col(key), tokens=n_tokens, copy=F.monotonically_increasing_id()
        ),
        "lengths",
    ).rows
    pieces = sizes.withColumn(
        "piece",
        F.expr(f"explode(sequence(0, int(greatest(tokens - 1, 0) DIV {max_len})))"),
    )
    size_sql = f"int(least(tokens - piece * {max_len}L, {max_len}))"
    return project(
        pieces, "key", "piece", "copy", size=size_sql, draw="xxhash64(key, piece)"
    )


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int, int]]:
    """Pack items in input order, returning ``(bin id, offset, final bin capacity, final bin load)`` for each."""
    lengths = sorted(costs)
    # For each minimum length, precompute the capacity with the lowest cost per token and with the lowest total cost.
    initial_caps = [
        min(lengths[i:], key=lambda length: costs[length] / length)
        for i in range(len(lengths))
    ]
    final_caps = [min(lengths[i:], key=costs.get) for i in range(len(lengths))]
    open_bins: list[tuple[int, int]] = []
    loads, slots = [], []
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space, bin_id = initial_caps[bisect_left(lengths, size)], len(loads)
            loads.append(0)
        slots.append((bin_id, loads[bin_id]))
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return [
        (bin_id, offset, final_caps[bisect_left(lengths, loads[bin_id])], loads[bin_id])
        for bin_id, offset in slots
    ]


def build_sequences(
    pieces: DataFrame,
    docs: DataFrame,
    tokens: str = "token_ids",
    key: str = "doc_id",
    pad_token_id: int = 0,
) -> DataFrame:
    """Assemble sequences with their ``sequence_id``, padded ``token_ids``, and each piece's key and start offset.

    ``pieces`` is the output of :func:`pack_documents`. The join key ``key`` must be unique in ``docs``. The query fails
    if a sequence's token count differs from its packed length.
    """
    doc_tokens = project(docs, owner=F.col(key), tokens=F.col(tokens))
    joined = pieces.where("piece_length > 0").join(
        doc_tokens, F.col(key).eqNullSafe(F.col("owner")), "left"
    )
    piece_tokens = F.slice(
        "tokens", (F.col("piece_start") + 1).cast("int"), "piece_length"
    ).alias("tokens")
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("sequence_offset", key, piece_tokens))
    )
    sequences = aggregate(
        joined, "sequence_id", "sequence_length", "sequence_used", parts=sorted_pieces
    )
    content = F.flatten("parts.tokens")
    padding = F.array_repeat(
        F.lit(pad_token_id), F.col("sequence_length") - F.col("sequence_used")
    )
    length_error = F.raise_error(
        F.lit(f"the tokens do not match the packed lengths; is {key} unique?")
    )
    return project(
        sequences,
        "sequence_id",
        token_ids=F.when(
            F.size(content) == F.col("sequence_used"), F.concat(content, padding)
        ).otherwise(length_error),
        keys=F.col("parts")[key],
        starts="parts.sequence_offset",
    )
