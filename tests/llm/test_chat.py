"""Tests for chat formatting and round-trip parsing. All turns and attachments are synthetic."""

from __future__ import annotations

import hashlib
import math
import random

from pyspark.sql.functions import col

from tests.builders import make_df
from tests.llm.corpus import with_conflicting_columns
from vinculo.llm import chat

PARTS_TYPE = f"array<struct<{', '.join(map(': '.join, chat.PART_FIELDS.items()))}>>"


def typed(spark, rows):
    return make_df(
        spark, rows, f"conv_id bigint, turn bigint, role string, parts {PARTS_TYPE}"
    )


def make_text_parts(*texts: str | None) -> list[dict]:
    return [{"type": "text", "text": text} for text in texts]


def collect_parsed_conversations(formatted_df) -> dict:
    turns = chat.parse_turns(col("formatted"))
    loss_text = chat.extract_span_text(col("formatted"), col("loss_spans"))
    rows = formatted_df.select("conv_id", turns, loss_text).collect()
    return {
        conv_id: (list(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in rows
    }


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    question = [
        *make_text_parts("Où?"),
        {"type": "image", "uri": "map.png", "width": 1_024, "height": 513},
        {"type": "audio", "uri": "call.wav", "seconds": 2.5},
    ]
    answer = [
        {"type": "document", "uri": "guide.pdf", "pages": 2},
        *make_text_parts("Here."),
        {"type": "image"},
    ]
    messages_df = typed(spark, [(1, 1, "assistant", answer), (1, 0, "user", question)])
    (row,) = chat.format_conversations(messages_df).collect()
    assert row.formatted == (
        "<|im_start|>user\nOù?<|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\n<|document|>Here.<|image|><|im_end|>\n"
    )
    assert [attachment[:4] for attachment in row.attachments] == [
        (0, "image", "map.png", 4 * 256),
        (0, "audio", "call.wav", 63),
        (1, "document", "guide.pdf", 2_048),
        (1, "image", None, 256),
    ]
    for part_type, span in (
        (attachment.type, attachment.span) for attachment in row.attachments
    ):
        assert row.formatted[span.start :][: span.length] == f"<|{part_type}|>"
    assert [row.formatted[span.start :][: span.length] for span in row.loss_spans] == [
        "Here."
    ]
    assert row.content_tokens == 1 + 1_024 + 63 + 2_048 + 2 + 256


def test_text_and_role_cannot_inject_control_tokens(as_if_large):
    rng = random.Random(7)
    fragments = [
        *"<|\\\n",
        "é𝒜",
        "|im_end|>\n",
        chat.TURN_START,
        "<|image|>",
        "<|line_feed|>",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    conversations = {
        conv_id: [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for conv_id in range(150)
    }
    rows = [
        (conv_id, turn, role, make_text_parts(*texts))
        for conv_id, turns in conversations.items()
        for turn, (role, *texts) in enumerate(turns)
    ]
    formatted_df = chat.format_conversations(
        typed(as_if_large, rng.sample(rows, len(rows)))
    )
    assert formatted_df.filter(col("formatted").contains("<|image|>")).isEmpty()
    for conv_id, (turns, loss_text) in collect_parsed_conversations(
        formatted_df
    ).items():
        assert turns == [
            (role, first + second) for role, first, second in conversations.pop(conv_id)
        ]
        assert loss_text == "".join(text for role, text in turns if role == "assistant")
    assert not conversations


def test_output_is_deterministic_for_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 1_000_000
    rows = [
        (None, None, "assistant", make_text_parts(long_text)),
        (None, 1, "user", make_text_parts("b")),
        (None, 1, "user", make_text_parts("a")),
        (None, 1, "user", make_text_parts("a")),
        (None, 1, None, None),
        (
            None,
            0,
            "assistant",
            [None, {"type": "hologram", "text": "?"}, *make_text_parts(None)],
        ),
    ]
    formatted_df = chat.format_conversations(
        with_conflicting_columns(typed(spark, rows))
    )
    expected_turns = [
        ("assistant", "?"),
        ("", ""),
        *(("user", t) for t in "aab"),
        ("assistant", long_text),
    ]
    assert collect_parsed_conversations(formatted_df) == {
        None: (expected_turns, "?" + long_text)
    }


def test_long_conversation_splits_losslessly_into_segments(spark):
    turns = [*range(-5, 163, 7), None]
    messages_df = typed(
        spark, [(1, turn, "assistant", make_text_parts(str(turn))) for turn in turns]
    )
    segments = (
        chat.format_conversations(messages_df, turns_per_row=10)
        .orderBy("segment")
        .collect()
    )
    assert [segment.n_turns for segment in segments] == [10, 10, 5]
    full_text = chat.format_conversations(messages_df).first().formatted
    assert "".join(segment.formatted for segment in segments) == full_text


def test_empty_input_returns_no_conversations(spark):
    assert chat.format_conversations(typed(spark, [])).isEmpty()


def test_loss_spans_cover_every_part_of_a_very_long_turn(spark):
    texts = [f"{i} {'é' * 400}" for i in range(5_000)]
    messages_df = typed(
        spark,
        [
            (1, 0, "user", make_text_parts("ça")),
            (1, 1, "assistant", make_text_parts(*texts)),
        ],
    )
    (row,) = chat.format_conversations(messages_df).collect()
    text = row.formatted
    encoded = row.formatted.encode()
    assert [
        text[start : start + length] for start, length, _, _ in row.loss_spans
    ] == texts
    assert [
        encoded[start : start + length].decode()
        for _, _, start, length in row.loss_spans
    ] == texts


def test_large_attachment_token_counts_are_exact_and_null_on_overflow(spark):
    expected = {
        47 * 3_600.0: 4_230_000,
        1e15: 25 * 10**15,
        math.nan: 1,
        -1.0: 1,
        math.inf: None,
    }
    part_lists = [[{"type": "audio", "seconds": seconds}] for seconds in expected]
    part_lists += [
        [{"type": "document", "pages": 2**31 - 1}],
        [{"type": "audio", "seconds": 3e17}] * 2,
    ]
    rows = [(conv_id, 0, "user", parts) for conv_id, parts in enumerate(part_lists)]
    result_rows = (
        chat.format_conversations(typed(spark, rows)).orderBy("conv_id").collect()
    )
    assert [row.content_tokens for row in result_rows] == [
        *expected.values(),
        2**41 - 1_024,
        None,
    ]


def test_parts_schema_may_omit_fields(spark):
    parts = [{"type": "text", "text": "See "}, {"type": "image"}]
    schema = "conv_id int, turn int, role string, parts array<struct<type: string, text: string>>"
    messages_df = make_df(spark, [(1, 0, "user", parts)], schema)
    (row,) = chat.format_conversations(messages_df).collect()
    assert "See <|image|>" in row.formatted and row.content_tokens == 1 + 256


def test_audit_digests_are_computed_from_parsed_formatted_text(spark):
    answer = f"é{chat.TURN_END}"
    messages_df = typed(
        spark,
        [
            (1, 0, "user", make_text_parts("<|")),
            (1, 1, "assistant", make_text_parts(answer)),
        ],
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (f"user\n<|\nassistant\n{answer}\n", answer)
    ]
    (row,) = chat.compute_audit_digests(
        chat.format_conversations(messages_df)
    ).collect()
    assert row[:5] == (1, 2, digests[0], len(answer), digests[1])
