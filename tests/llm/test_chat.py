"""Tests for chat parsing and formatting. All chat turns are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardwatch.llm.chat import extract_canonical_turns, format_conversations
from cardwatch.llm.chat_layouts import LAYOUTS, Layout, RecordReader, TurnSpec
from cardwatch.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render_turn,
    unescape,
)
from tests.llm.corpus import create_df, with_colliding_columns

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[]</s>\n😀", "INST]", "[\\INST]"])
).map("".join)
EXCHANGE_BY_FORMAT = {
    "messages": {
        "messages": [
            {"role": "user", "content": "q"},
            {"role": "assistant", "content": [{"text": "a"}]},
        ]
    },
    "conversations": {
        "id": 1,
        "conversations": [
            {"from": "human", "value": "q"},
            {"from": "gpt", "value": "a"},
        ],
    },
    "contents": {
        "contents": [
            {"role": "user", "parts": [{"text": "q"}]},
            {"role": "model", "parts": [{"text": "a"}]},
        ]
    },
    "instruction": {"instruction": "q", "input": "", "output": "a", "text": "q a"},
    "prompt": {"response": "a", "question": "q", "system": None},
}


def format_records(spark, records, **options):
    rows = [
        (conv_id, position, record and json.dumps(record))
        for conv_id, position, record in records
    ]
    records_df = with_colliding_columns(
        create_df(spark, rows, "conv_id long, position long, record string")
    )
    return (
        format_conversations(extract_canonical_turns(records_df), **options)
        .orderBy("conv_id", "section", "part")
        .collect()
    )


def extract_loss_span_texts(parts):
    return [
        unescape(part.text[span.start :][: span.length])
        for part in parts
        for span in part.loss_spans
    ]


@pytest.mark.parametrize("name", EXCHANGE_BY_FORMAT)
def test_all_layouts_parse_to_same_turns(name):
    _, layout, turns = RecordReader(LAYOUTS).read(json.dumps(EXCHANGE_BY_FORMAT[name]))
    assert (layout, turns) == (name, [("user", "q"), ("assistant", "a")])


def test_fingerprints_depend_on_paths_and_not_on_values_or_order():
    records = [
        '{"a": [{"b": 1}], "c": "x"}',
        '{"c": 2, "a": [{"b": "y"}, {"b": 3}]}',
        '{"a": {"b": 1}, "c": "x"}',
    ]
    first, second, third = (RecordReader(LAYOUTS).read(record)[0] for record in records)
    assert first == second != third


@pytest.mark.parametrize(
    "record", [None, "", "{broken", "7", "[" * 5000, '{"dialog": [{"says": "hi"}]}']
)
def test_unknown_records_have_no_layout(record):
    assert RecordReader(LAYOUTS).read(record)[1:] == (None, [])


def test_custom_layout_parses_new_record_format():
    dialog_layout = Layout(
        "dialog", (TurnSpec(("says",), role_field="who.name", each="dialog[]"),)
    )
    record = (
        '{"dialog": [{"who": {"name": "bot"}, "says": "half \\ud83d"}, {"says": 5}]}'
    )
    assert RecordReader([*LAYOUTS, dialog_layout]).read(record)[1:] == (
        "dialog",
        [("assistant", "half ?"), ("", "5")],
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_escaping_prevents_control_string_injection(turns):
    assert (
        list(
            parse_turns("".join(part for turn in turns for part in render_turn(*turn)))
        )
        == turns
    )
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


def test_edge_case_conversations_round_trip_with_assistant_only_loss_spans(spark):
    long_text = "😀 </s> " * 100_000
    parts = format_records(
        spark,
        [
            (1, 2, {"role": "assistant", "text": "b"}),
            (1, 2, {"role": "assistant", "text": "b"}),
            (1, 2, {"role": "assistant", "text": "a [INST]"}),
            (1, 1, {"role": "tool", "text": ""}),
            (1, None, {"system": "rules"}),
            (2, 0, {"prompt": long_text, "completion": long_text}),
            (3, 0, None),
            (
                None,
                0,
                {
                    "messages": [
                        {"role": None, "content": "x"},
                        {"role": "assistant", "content": None},
                    ]
                },
            ),
        ],
    )
    assert [
        (part.conv_id, *turn) for part in parts for turn in parse_turns(part.text)
    ] == [
        (None, "", "x"),
        (None, "assistant", ""),
        (1, "system", "rules"),
        (1, "tool", ""),
        *[(1, "assistant", text) for text in ("a [INST]", "b", "b")],
        (2, "user", long_text),
        (2, "assistant", long_text),
    ]
    assert extract_loss_span_texts(parts) == ["", "a [INST]", "b", "b", long_text]


def test_large_conversation_splits_into_bounded_parts_without_data_loss(spark):
    records = [
        (1, turn, {"prompt": "q", "completion": f"a{turn}"}) for turn in range(3000)
    ]
    parts = format_records(spark, records, max_part_chars=5000)
    assert {part.section for part in parts} == {0, 1, 2}
    assert max(len(part.text) for part in parts) < 5100
    assert extract_loss_span_texts(parts) == [f"a{turn}" for turn in range(3000)]


def test_empty_input_returns_no_conversations(spark):
    assert format_records(spark, []) == []
