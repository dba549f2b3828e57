"""Tests for formatting and parsing conversations. All turns are synthetic."""

import random

from pyspark.sql.functions import col

from tests.llm.support import EDGE_CASE_TEXTS, sha256_hex, with_conflicting_columns
from tests.support import get_executed_plan
from vanehouse.llm import chat, queries
from vanehouse.operators import series

TEXT_TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MULTIPART_TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>"
)
ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>",
    "<|image|>",
    "<|newline|>",
    "<\\|",
    *"<|\\\n\ufeff😀$1",
]


def text(content):
    return {"type": "text", "text": content}


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    image = {"type": "image", "uri": "a.png", "width": 56, "height": 57}
    audio = {"type": "audio", "uri": "b.wav", "seconds": 2.2}
    document = {"type": "document", "uri": "c.pdf", "pages": 3}
    turns = [
        (
            1,
            1,
            "assistant",
            [text("é <"), text("|image|>"), {"type": "image"}, text("done")],
        ),
        (
            1,
            0,
            "user",
            [
                text("<|image|>?"),
                image,
                audio,
                document,
                None,
                {"type": "?", "text": "x"},
            ],
        ),
        (1, 2, None, None),
    ]
    formatted_df = chat.format_conversations(
        spark.createDataFrame(turns, MULTIPART_TURN_SCHEMA)
    )
    assert (
        "EvalPython" not in get_executed_plan(formatted_df)
        and get_executed_plan(formatted_df).count("Exchange") == 1
    )
    (row,) = formatted_df.collect()
    assert row.text == (
        "<|im_start|>user\n<\\|image|>?\n<|image|>\n<|audio|>\n<|document|>\n\nx<|im_end|>\n"
        "<|im_start|>assistant\né <\n|image|>\n<|image|>\ndone<|im_end|>\n"
        "<|im_start|>\n<|im_end|>\n"
    )
    assert [(a.turn, a.type, a.uri, a.n_tokens) for a in row.attachments] == [
        (0, "image", "a.png", 6),
        (0, "audio", "b.wav", 55),
        (0, "document", "c.pdf", 768),
        (1, "image", None, 1),
    ]
    assert all(row.text.startswith(f"<|{a.type}|>", a.start) for a in row.attachments)
    assert [row.text[s.start :][: s.length] for s in row.loss_spans] == [
        "é <",
        "|image|>",
        "done",
    ]
    assert (row.n_turns, row.n_attachment_tokens) == (3, 830)


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(0)

    def make_fuzz_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(6)))

    all_messages = [
        (rng.choice(["assistant", "user", None, make_fuzz_text()]), make_fuzz_text())
        for _ in range(600)
    ]
    all_messages += [("assistant", content) for content in EDGE_CASE_TEXTS * 4]
    conversations = {None: all_messages[:5], 1: all_messages[5:6], 2: all_messages[6:]}
    turns = [
        (conv_id, n, *message)
        for conv_id, messages in conversations.items()
        for n, message in enumerate(messages)
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(turns[::-1], TEXT_TURN_SCHEMA)
    )
    rows = {row.conv_id: row for row in queries.chat_digests(turns_df).collect()}
    for conv_id, messages in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{content or ''}\n" for role, content in messages
        )
        loss_text = "".join(
            content or "" for role, content in messages if role == "assistant"
        )
        assert rows[conv_id][1:5] == (
            len(messages),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
        )


def test_long_conversation_splits_into_bounded_segments_at_turn_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(series, "MIN_SLICE_ROWS", 50)
    turns = [(7, n, "assistant", f"turn {n}") for n in range(1_000)]
    turns_df = spark.createDataFrame(turns, TEXT_TURN_SCHEMA).withColumn(
        "parts", chat.text_parts("text")
    )
    segments = (
        chat.format_conversations(turns_df, segment_chars=2_000)
        .orderBy("segment")
        .collect()
    )
    assert len(segments) > 10 and max(len(row.text) for row in segments) < 2_050
    loss_texts = [
        row.text[s.start :][: s.length] for row in segments for s in row.loss_spans
    ]
    assert loss_texts == [content for *_, content in turns]


def test_duplicate_and_unnumbered_turns_are_kept_in_deterministic_order(spark):
    turns = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, "x", "first"),
    ]
    turns_df = spark.createDataFrame(turns, TEXT_TURN_SCHEMA).withColumn(
        "parts", chat.text_parts("text")
    )
    parsed_turns = (
        chat.format_conversations(turns_df)
        .select(chat.parse_turns(col("text")))
        .first()[0]
    )
    assert [turn.text for turn in parsed_turns] == ["first", "a", "a", "b"]
    assert queries.chat_digests(turns_df.limit(0)).collect() == []
