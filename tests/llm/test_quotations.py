"""Quote parsing and reply threading tests. All messages and authors are synthetic."""

import random
import textwrap

from quaystar.llm.quotations import format_conversations, link_replies, quote_levels
from tests.compare import sorted_rows_of
from tests.llm import corpus

QUESTION = "When does the ferry leave the north quay? I could not find the winter timetable anywhere."
ANSWER = "It leaves at nine on weekdays, and at ten on Sundays."


def quote_text(text: str, level: int = 1) -> str:
    return "\n".join("> " * level + line for line in text.split("\n"))


def make_messages_df(spark, rows):
    return corpus.with_conflicting_columns(
        spark.createDataFrame(rows, "message_id bigint, role string, text string")
    )


def test_quote_levels_handles_nesting_attributions_and_fenced_code():
    text = "Kim wrote:\r\n\r\n>Sam said:\n>> old\n > > older\n> newer\nAs I wrote:\n```\n>>> 1 > 0\n```"
    assert quote_levels(text) == [
        *[(0, ""), (2, "old"), (2, "older"), (1, "newer")],
        *[(0, "As I wrote:"), (0, "```"), (0, ">>> 1 > 0"), (0, "```")],
    ]


def test_links_and_formats_example_thread(spark):
    texts = [
        QUESTION,
        f"Sam wrote:\n{quote_text(textwrap.fill(QUESTION.upper(), 30))}\n\n{ANSWER}",
        f"Thanks!\n\n{quote_text(QUESTION, 2)}\n{quote_text(ANSWER)}",
        "See below.\n> [...] Snip. I could not find the winter timetable anywhere.\nIt hangs by the gate.",
        f"{quote_text(QUESTION, 2)}\n> A reply that is missing from the archive.\nAgreed.",
        "> Something that is only written later on.\nHow odd.",
        "Something that is only written later on.",
        quote_text(ANSWER),
    ]
    linked_df = link_replies(
        make_messages_df(
            spark, [(key, f"writer{key}", text) for key, text in enumerate(texts)]
        )
    )
    assert sorted_rows_of(
        linked_df.select(
            "message_id", "parent_id", "conversation_id.id", "depth", "position", "text"
        )
    ) == [
        (0, None, 0, 0, 0, QUESTION),
        (1, 0, 0, 1, 1, ANSWER),
        (2, 1, 0, 2, 2, "Thanks!"),
        (3, 0, 0, 1, 4, "See below.\n\nIt hangs by the gate."),
        (4, 0, 0, 1, 5, "Agreed."),
        (5, None, 5, 0, 0, "How odd."),
        (6, None, 6, 0, 0, texts[6]),
        (7, 1, 0, 2, 3, ""),
    ]
    transcripts = format_conversations(
        linked_df, template="%s: %s|", part_messages=4
    ).where("conversation_id.id = 0")
    assert sorted(
        transcripts.select("part", "messages.message_id", "text").collect()
    ) == [
        (0, [0, 1, 2, 7], f"writer0: {QUESTION}|writer1: {ANSWER}|writer2: Thanks!|"),
        (1, [3, 4], "writer3: See below.\n\nIt hangs by the gate.|writer4: Agreed.|"),
    ]


def test_reconstructs_random_threads_with_long_chain_and_duplicate_root_texts(
    spark, spread_out
):
    rng, bodies, parents = random.Random(0), [], []
    for key in range(600):
        if key < 200:
            parents.append(key - 1 if key % 2 else None)
        else:
            parents.append(
                key - 1 if key < 240 else rng.choice([None, rng.randrange(200, key)])
            )
        bodies.append(
            "Hello, is anyone there?"
            if key < 200 and not key % 2
            else f"{corpus.random_text(rng, 12)} {key}"
        )
    rows = [
        (
            key,
            "user",
            (
                bodies[key]
                if parent is None
                else f"{quote_text(bodies[parent])}\n{bodies[key]}"
            ),
        )
        for key, parent in enumerate(parents)
    ]

    def get_path_from_root(key: int) -> list[int]:
        return (
            [key] if parents[key] is None else [*get_path_from_root(parents[key]), key]
        )

    linked_df = link_replies(make_messages_df(spark, rng.sample(rows, len(rows))))
    preorder = sorted(range(600), key=get_path_from_root)
    expected = [
        (
            key,
            parents[key],
            root,
            len(reply_chain),
            preorder.index(key) - preorder.index(root),
            bodies[key],
        )
        for key, (root, *reply_chain) in enumerate(map(get_path_from_root, range(600)))
    ]
    result = linked_df.select(
        "message_id", "parent_id", "conversation_id.id", "depth", "position", "text"
    )
    assert sorted_rows_of(result) == expected


def test_handles_null_duplicate_and_very_long_messages(spark):
    long_text = corpus.random_text(random.Random(1), 100_000)
    rows = [
        (None, None, long_text),
        (1, "a", None),
        (2, "b", f"> {long_text}\nToo long."),
        (3, "c", "x"),
        (3, "c", "> y\ny"),
    ]
    linked_df = link_replies(make_messages_df(spark, rows * 2))
    assert sorted_rows_of(linked_df.select("message_id", "depth", "text")) == [
        *[(1, 0, ""), (2, 1, "Too long."), (3, 0, "x"), (3, 0, "y")],
        (None, 0, long_text),
    ]
    transcripts = sorted(
        text for (text,) in format_conversations(linked_df).select("text").collect()
    )
    assert (
        len(transcripts) == 4
        and transcripts[0] == ""
        and transcripts[-1].startswith("<|im_start|>unknown\n")
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(link_replies(make_messages_df(spark, []))).collect() == []
    )
