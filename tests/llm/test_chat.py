"""Tests for chat formatting. All turns, including the template injection attempts, are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docklake.llm import chat, queries
from docklake.schemas import LONG, STRING, table_schema
from tests.builders import table
from tests.llm.corpus import sort_rows, collect_sorted_tuples, with_conflicting_columns

SCHEMA = table_schema(conv_id=LONG, turn=LONG, role=STRING, text=STRING)
TEMPLATE = chat.ChatTemplate()
# The closing marker overlaps itself, so text can form a marker at its boundary without containing a full one.
OVERLAPPING_TEMPLATE = chat.ChatTemplate(
    begin="@go", roles={"user": ("@u", "@@"), "assistant": ("@a", "@@")}
)

FRAGMENTS = [
    *"<[]>/\\@ \nsu🦩",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "[ANSWER]",
    "[/ROLE]",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
TURNS = st.lists(
    st.tuples(
        st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
        ADVERSARIAL_TEXT,
    ),
    max_size=4,
)


def turns_table(spark, rows):
    return table(spark, SCHEMA, [dict(zip(SCHEMA.names, row)) for row in rows])


def digests(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_turns, loss_text)
    )
    return len(turns), turns_digest, len(loss_text), loss_digest


@settings(max_examples=400, deadline=None, database=None)
@given(st.sampled_from([TEMPLATE, OVERLAPPING_TEMPLATE]), TURNS)
def test_round_trip_preserves_turns_and_loss_mask(template, turns):
    text, spans = template.render(turns)
    assert template.parse(text) == turns
    loss_texts = [template.unescape(text[start:end]) for start, end in spans]
    assert loss_texts == [content for role, content in turns if role == "assistant"]


def test_only_conflicting_content_is_escaped():
    text, _ = TEMPLATE.render(
        [("user", "a[0] < b\\n"), ("assistant", "</s>[INST] x[1]")]
    )
    assert text == "<s>[INST]a[0] < b\\n[/INST][ANSWER]<\\/s>[\\INST] x[1]</s>"


@pytest.mark.parametrize(
    "text",
    [
        "",
        "x<s>",
        "<s>x",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[/INST]",
        "<s>[INST][/INST] ",
    ],
)
def test_parser_rejects_invalid_syntax(text):
    with pytest.raises(chat.ChatSyntaxError):
        TEMPLATE.parse(text)


@pytest.mark.parametrize(
    ("limits", "parts"), [({}, 4), ({"turns_per_section": 3, "part_chars": 10}, 7)]
)
def test_edge_case_rows_round_trip_in_order_regardless_of_chunking(
    spark, limits, parts
):
    long_text = "[INST]" * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 7, "assistant", long_text),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, 1, None, None),
        *[(1, 2, "assistant", "🦩")] * 2,
        (None, -4, "tool", ""),
        (None, 0, "assistant", None),
    ]
    ordered_turns = [
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        *[("assistant", "🦩")] * 2,
        ("assistant", long_text),
        ("user", "last"),
    ]
    formatted_df = chat.format_conversations(
        with_conflicting_columns(turns_table(spark, rows)), **limits
    )
    expected = [
        (1, *digests(ordered_turns)),
        (None, *digests([("tool", ""), ("assistant", "")])),
    ]
    assert collect_sorted_tuples(
        chat.digest_formatted_conversations(formatted_df).drop("formatted_chars")
    ) == sort_rows(expected)
    assert formatted_df.count() == parts


def test_empty_table(spark):
    assert queries.compute_chat_digests(turns_table(spark, [])).isEmpty()
