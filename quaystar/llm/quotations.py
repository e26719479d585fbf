"""Reconstruct email and forum threads from quoted text and format them as chat transcripts.

Replies rarely identify their parent reliably, but they do quote it. Each message is parsed into unquoted text and
quoted passages at each ``>`` nesting level. Passages are normalised and hashed, and each quoted hash is joined to the
most recent earlier message that contains it unquoted. The resulting reply trees are output in depth-first order with
quotes removed, so passages are not duplicated in the training data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaystar.llm.arrays import to_struct_array, text_udf
from quaystar.llm.frames import write_intermediate
from quaystar.operators.ordered import (
    SlicedWindowFunction,
    with_ordered_windows,
    lag_row,
)
from quaystar.operators.relational import aggregate, project, union_all

# ChatML template for one turn, formatted with the role and text.
TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"
# Shorter sentences are too ambiguous to identify a source message.
MIN_SENTENCE_CHARACTERS = 20

_QUOTE_MARKS = re.compile(r" {0,3}>[> \t]*")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b", re.IGNORECASE
)
_SENTENCE_END = re.compile(r"(?<=[.!?]) ")
_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct({"level": pa.int32(), "hash": pa.int64(), "size": pa.int32()})
)
_PASSAGES_SQL_TYPE = "array<struct<level int, hash bigint, size int>>"


def link_replies(
    messages: DataFrame, key: str = "message_id", text: str = "text", role: str = "role"
) -> DataFrame:
    """Link each message to its parent and assign it a position in a conversation.

    Returns ``conversation_id``, ``position``, ``depth``, ``key``, ``parent_id``, ``role`` and the unquoted ``text``.

    ``key`` can be any type that sorts in send order, such as a struct of timestamp and id; nulls sort first. The parent
    is the earlier message that contributed the most quoted text at the lowest quote level with a known source, with
    ties going to the latest. A reply whose parent is missing therefore links to its grandparent, and a message with no
    matched quotes starts a new conversation. Whole paragraphs are matched first, falling back to sentences for trimmed
    quotes. Positions are zero-based in depth-first preorder, with siblings sorted by key. ``conversation_id`` combines
    the root message's key and content hash.

    Null text is treated as empty, and long texts are never truncated. Duplicate rows are dropped, but distinct messages
    that share a key are all kept. Other columns are ignored.
    """
    identity = F.struct(
        F.col(key).alias("id"), F.xxhash64(F.isnull(role), role, text).alias("content")
    )
    raw_messages = project(
        messages, message=identity, role=F.col(role), text=F.col(text)
    )
    parse_udf = text_udf(_parse_messages, f"own string, passages {_PASSAGES_SQL_TYPE}")
    parsed = project(raw_messages, "message", "role", parsed=parse_udf("text")).select(
        "message", "role", "parsed.*"
    )
    deduplicated = write_intermediate(
        parsed.dropDuplicates(["message"]), "messages"
    ).rows
    ordered = _order_depth_first(_find_parents(raw_messages, deduplicated))
    return project(
        ordered.join(deduplicated.drop("passages"), "message"),
        conversation_id="root",
        position="position",
        depth="depth",
        **{key: "message.id"},
        parent_id="parent.id",
        role="role",
        text="own",
    )


def format_conversations(
    linked: DataFrame,
    key: str = "message_id",
    template: str = TURN_TEMPLATE,
    part_messages: int = 64,
) -> DataFrame:
    """Format :func:`link_replies` output as transcripts with ``conversation_id``, ``part``, ``messages`` and ``text``.

    Conversations are split into parts of at most ``part_messages`` messages to limit row size. ``messages`` lists each
    message's key, parent and role. Messages with no unquoted text are listed but do not produce a turn.
    """
    turn = F.format_string(
        template, F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE)), "text"
    )
    metadata = F.struct(key, "parent_id", "role").alias("about")
    entry = F.struct(
        "position", metadata, F.when(F.col("text") != "", turn).alias("turn")
    )
    part = F.expr(f"position DIV {part_messages} AS part")
    parts = aggregate(
        linked, "conversation_id", part, entries=F.sort_array(F.collect_list(entry))
    )
    return project(
        parts,
        "conversation_id",
        "part",
        messages="entries.about",
        text="array_join(entries.turn, '')",
    )


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Return ``(quote level, text)`` for each line, with quote markers stripped.

    Attribution lines ("Ann wrote:") that precede a deeper quote are dropped. Fenced code is never treated as a quote.
    """
    lines: list[tuple[int, str]] = []
    in_code_fence, prev_index = False, None
    for line in text.replace("\r\n", "\n").split("\n"):
        markers = None if in_code_fence else _QUOTE_MARKS.match(line)
        level, body = (
            (markers[0].count(">"), line[markers.end() :]) if markers else (0, line)
        )
        in_code_fence ^= not level and body.lstrip().startswith("```")
        if body.strip():
            if (
                prev_index is not None
                and lines[prev_index][0] < level
                and _is_attribution_line(lines[prev_index][1])
            ):
                del lines[prev_index]
            prev_index = len(lines)
        lines.append((level, body))
    return lines


def _is_attribution_line(line: str) -> bool:
    return line.rstrip().endswith(":") and bool(_ATTRIBUTION.search(line))


def _iter_paragraphs(lines: list[tuple[int, str]]) -> Iterator[tuple[int, str]]:
    """Group consecutive non-blank lines at the same quote level into paragraphs, normalising case and whitespace."""
    for (level, has_text), group in groupby(
        lines, lambda line: (line[0], bool(line[1].strip()))
    ):
        if has_text:
            yield level, " ".join(
                " ".join(body for _, body in group).casefold().split()
            )


def _hash_passage(level: int, passage: str) -> tuple[int, int, int]:
    return level, xxhash.xxh3_64_intdigest(passage.encode()) - (1 << 63), len(passage)


def _parse_messages(texts: pa.Array) -> pa.StructArray:
    unquoted_texts, passages = [], []
    for lines in map(quote_levels, texts.fill_null("").to_pylist()):
        by_level = groupby(lines, lambda line: line[0])
        blocks = (
            "\n".join(body for _, body in group)
            for level, group in by_level
            if not level
        )
        unquoted_texts.append(
            "\n\n".join(block.strip("\n") for block in blocks if block.strip())
        )
        passages.append(
            [_hash_passage(*paragraph) for paragraph in _iter_paragraphs(lines)]
        )
    return to_struct_array(
        own=pa.array(unquoted_texts, pa.string()),
        passages=pa.array(passages, _PASSAGES_ARROW_TYPE),
    )


def _hash_sentences(texts: pa.Array) -> pa.Array:
    def hash_message_sentences(text: str) -> list[tuple[int, int, int]]:
        return [
            _hash_passage(level, sentence)
            for level, paragraph in _iter_paragraphs(quote_levels(text))
            for sentence in _SENTENCE_END.split(paragraph)
            if len(sentence) >= MIN_SENTENCE_CHARACTERS
        ]

    return pa.array(
        [hash_message_sentences(text) for text in texts.fill_null("").to_pylist()],
        _PASSAGES_ARROW_TYPE,
    )


def _find_parents(raw_messages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each ``message`` with its ``parent``, which is null if no quote matches."""
    min_levels = project(
        parsed, "message", shallowest="array_min(array_remove(passages.level, 0))"
    )
    with_source = min_levels.join(
        _find_best_source(_explode_passages(parsed)), "message", "left"
    )
    flagged = with_source.withColumn(
        "unexplained", F.expr("NOT source.level <=> shallowest")
    )
    coarse = write_intermediate(
        flagged, "quoted-paragraphs", unexplained=F.count_if("unexplained")
    )
    if not coarse.metrics["unexplained"]:
        return project(coarse.rows, "message", parent="source.author")
    sentence_hashes = project(
        raw_messages,
        "message",
        passages=text_udf(_hash_sentences, _PASSAGES_SQL_TYPE)("text"),
    )
    sentences = _explode_passages(write_intermediate(sentence_hashes, "sentences").rows)
    quoted = sentences.where("level > 0").join(
        coarse.rows.where("unexplained"), "message", "left_semi"
    )
    fine = _find_best_source(
        quoted.unionByName(sentences.where("level = 0"))
    ).withColumnRenamed("source", "finer")
    parent = "IF(source IS NULL OR finer.level < source.level, finer, source).author"
    return write_intermediate(
        project(coarse.rows.join(fine, "message", "left"), "message", parent=parent),
        "parents",
    ).rows


def _explode_passages(messages: DataFrame) -> DataFrame:
    return messages.selectExpr("message", "inline(passages)")


def _find_best_source(passages: DataFrame) -> DataFrame:
    """Return the best-matching ``source`` for each quoting ``message``, as a struct of ``level`` and ``author``."""
    author = F.when(F.col("is_own"), F.col("message"))
    latest_author = SlicedWindowFunction(
        lambda position: F.max(author),
        lambda summary, slice_window: F.max(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda preceding_max, row_window: F.greatest(
            F.max(author).over(row_window), preceding_max
        ),
    )
    # Sort a message's quoted passages before its unquoted ones so it cannot become its own parent.
    occurrences = passages.withColumn("is_own", F.col("level") == 0)
    matches = with_ordered_windows(
        occurrences, ["hash"], ["message", "is_own"], author=latest_author
    )
    scores = aggregate(
        matches.where("NOT is_own AND author IS NOT NULL"),
        "message",
        "level",
        "author",
        size="sum(size)",
    )
    return aggregate(
        scores,
        "message",
        source="max_by(struct(level, author), struct(-level, size, author))",
    )


def _order_depth_first(parents: DataFrame) -> DataFrame:
    """Return each ``message`` with its ``parent``, ``root``, ``depth`` and depth-first ``position`` in its tree.

    Uses pointer jumping over an Euler tour (Tarjan and Vishkin, 1985). The tour enters and exits each message, and each
    step points only to its predecessor. Every iteration doubles the pointer distance and accumulates the position and
    depth deltas, so no task has to hold an entire tree.
    """
    steps = _build_euler_tour_steps(parents)
    n_unfinished = F.count_if(F.expr("NOT finished AND NOT step.leaving"))
    while (
        checkpoint := write_intermediate(steps, "reply-steps", unfinished=n_unfinished)
    ).metrics["unfinished"]:
        predecessors = project(
            checkpoint.rows,
            back="step",
            earlier="struct(back, position, depth, finished)",
        )
        updated_steps = project(
            checkpoint.rows.where("NOT finished").join(predecessors, "back"),
            "step",
            "parent",
            back="earlier.back",
            position="position + earlier.position",
            depth="depth + earlier.depth",
            finished="earlier.finished",
        )
        steps = checkpoint.rows.where("finished").unionByName(updated_steps)
    entry_steps = checkpoint.rows.where("NOT step.leaving")
    return project(
        entry_steps,
        "parent",
        "position",
        "depth",
        message="step.message",
        root="back.message",
    )


def _build_euler_tour_steps(parents: DataFrame) -> DataFrame:
    """Return each Euler tour ``step`` with its predecessor (``back``) and its ``position`` and ``depth`` deltas."""

    def build_steps(
        df: DataFrame,
        is_exit: bool,
        exited: str,
        entered: str,
        position: int,
        depth: int,
    ) -> DataFrame:
        """Build steps whose predecessor is the exit from ``exited`` or, if that is null, the entry to ``entered``."""
        return project(
            df,
            "parent",
            step=f"struct(message, {is_exit} AS leaving)",
            back=f"struct(coalesce({exited}, {entered}) AS message, {exited} IS NOT NULL AS leaving)",
            position=f"{position}L",
            depth=f"{depth}L",
            finished="parent IS NULL",
        )

    replies = parents.where("parent IS NOT NULL")
    siblings = with_ordered_windows(
        replies, ["parent"], ["message"], elder=lag_row("message")
    )
    last_replies = aggregate(
        replies, "parent", youngest="max(message)"
    ).withColumnRenamed("parent", "message")
    return union_all(
        [
            build_steps(
                parents.where("parent IS NULL"),
                False,
                "NULL",
                "message",
                position=0,
                depth=0,
            ),
            build_steps(
                siblings, False, "elder.message", "parent", position=1, depth=1
            ),
            build_steps(
                replies.join(last_replies, "message", "left"),
                True,
                "youngest",
                "message",
                position=0,
                depth=-1,
            ),
        ]
    )
