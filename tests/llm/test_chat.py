"""Snapshot collapse and rendering. All conversations here are made up for the tests."""

import random

from clusterwatch.llm.chat import Template, format_conversations
from clusterwatch.workspace import setting
from tests.llm import corpora

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = Template("[", "]", ";")


def format_and_collect(spark, rows, **options):
    return sorted(
        format_conversations(
            corpora.frame(spark, rows, TURN_SCHEMA), **options
        ).collect()
    )


def test_drops_duplicate_and_prefix_conversations(spark):
    rng = random.Random(1)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a"), ("use", "ra")]
    chats = [rng.choices(messages, k=rng.randint(1, 5)) for _ in range(200)]
    # One conversation holds a third of all turns so that it spans several range partitions.
    long_chat = rng.choices(messages, k=1500)
    chats += [long_chat[:-1], long_chat, [*long_chat[:700], ("user", "c")]]
    rows = [
        (conv_id, turn * (1 + conv_id % 3) - 2, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = format_and_collect(
            spark, rows, template=PLAIN_TEMPLATE, part_turns=400
        )

    expected = []
    for conv_id, chat in enumerate(chats):
        is_prefix = any(other[: len(chat)] == chat != other for other in chats)
        if chats.index(chat) == conv_id and not is_prefix:
            for part, start in enumerate(range(0, len(chat), 400)):
                turns = [f"[{role}]{text};" for role, text in chat[start : start + 400]]
                expected.append(
                    (conv_id, part, chats.count(chat), len(turns), "".join(turns))
                )
    assert [row[:5] for row in actual] == expected


def test_trained_spans_cover_assistant_messages(spark):
    long_text = "wörd 🙂 " * 50_000
    messages = [
        ("system", "Be brief."),
        ("user", "Hi 🙂"),
        ("assistant", long_text),
        ("assistant", ""),
    ]
    [row] = format_and_collect(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    assert row.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
    )
    spans = [row.text[start : start + length] for start, length in row.trained_spans]
    assert spans == [f"{long_text}<|im_end|>\n", "<|im_end|>\n"]


def test_handles_nulls_duplicates_and_ties(spark):
    tied_turns = [(0, "user", "x"), (0, "user", "y")]
    rows = [(1, None, "user", "last"), (1, 5, None, None), *[(1, 0, "user", "hi")] * 3]
    rows += [(None, 0, "user", "lost"), *((2, *turn) for turn in tied_turns)]
    rows += [(3, *turn) for turn in reversed(tied_turns)]
    first, second = format_and_collect(spark, rows, template=PLAIN_TEMPLATE)
    assert first[:5] == (1, 0, 1, 3, "[user]hi;[unknown];[user]last;")
    assert second[:4] == (2, 0, 2, 2)


def test_empty_input(spark):
    assert format_and_collect(spark, []) == []
