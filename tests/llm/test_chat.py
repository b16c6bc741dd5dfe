"""Tests for chat normalization and formatting. All conversations are synthetic."""

import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from gatebook.llm import chat
from gatebook.llm.chat.layouts import get_field_paths, compute_schema_fingerprint
from gatebook.llm.chat.template import CONTROL_STRINGS, escape, render, unescape
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.texts import table

RECORDS_SCHEMA = "conv_id long, part long, record string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
QA_TURNS = [("user", "Q"), ("assistant", "A")]
ADVERSARIAL_FRAGMENTS = [
    *CONTROL_STRINGS,
    "&",
    "#",
    "&#60;",
    "<",
    "[",
    "s>",
    "/",
    "\n",
    "😀",
    "assistant",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=8
).map("".join)

EXAMPLES = [
    (
        "messages",
        {
            "messages": [
                {"role": "user", "content": [{"type": "text", "text": "Q"}]},
                {"role": "assistant", "content": "A"},
                {"role": "tool", "content": None},
            ]
        },
        [*QA_TURNS, ("tool", "")],
    ),
    (
        "speakers",
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        QA_TURNS,
    ),
    (
        "parts",
        {"contents": [{"role": "model", "parts": [{"text": "A"}, {"text": "B"}]}]},
        [("assistant", "A\n\nB")],
    ),
    ("turns", {"turns": [{"role": "user", "text": "\ud800"}]}, [("user", "?")]),
    ("exchanges", {"dialog": [{"user": "Q", "bot": "A"}] * 2}, QA_TURNS * 2),
    (
        "instruction",
        {
            "system": "S",
            "instruction": "Q",
            "input": "I",
            "output": "A",
            "meta": {"id": 1},
        },
        [("system", "S"), ("user", "Q\n\nI"), ("assistant", "A")],
    ),
    ("prompt", {"prompt": "Q", "response": "A", "messages": None}, QA_TURNS),
    ("question", {"question": "", "answer": 4}, [("user", ""), ("assistant", "4")]),
]


def test_schema_fingerprint_depends_only_on_field_paths():
    paths_a = get_field_paths({"a": [{"b": 1, "c": {"d": "x"}}], "e": None})
    paths_b = get_field_paths({"a": [{"c": {"d": ""}}, {"b": 2}, {"b": 3}]})
    assert paths_a == paths_b == {"a[].b", "a[].c.d"}
    assert (
        compute_schema_fingerprint(paths_a)
        == compute_schema_fingerprint(paths_b)
        != compute_schema_fingerprint({"a.b", "a.c.d"})
    )


def test_normalizes_known_layouts_and_reports_unmapped_records(spark):
    invalid_records = [None, "", "not json", "[" * 100_000, '{"prompt": "Q"}']
    texts = [*(json.dumps(record) for _, record, _ in EXAMPLES), *invalid_records]
    records = table(
        spark, [(n, 0, text) for n, text in enumerate(texts)], RECORDS_SCHEMA
    )
    normalized = chat.canonical_turns(records.selectExpr("*", "1 AS turns"))
    actual = [(row.layout, row.turns) for row in sorted(normalized.collect())]
    assert actual == [
        *((name, turns) for name, _, turns in EXAMPLES),
        *[(None, None)] * 5,
    ]
    unmapped = (
        chat.layout_census(normalized)
        .filter("layout IS NULL")
        .select("paths", "n_records")
    )
    assert_same_rows(unmapped, [([], 4), (["prompt"], 1)])


def test_layout_can_be_pinned_to_schema_fingerprint(spark):
    swapped_layout = chat.Layout("swapped", (chat.Turn(("answer",), "user"),))
    records = table(spark, [(1, 0, '{"question": "Q", "answer": "A"}')], RECORDS_SCHEMA)
    pinned = {compute_schema_fingerprint({"question", "answer"}): swapped_layout}
    assert chat.canonical_turns(records, pinned=pinned).first().turns == [("user", "A")]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            ADVERSARIAL_TEXT_STRATEGY | st.just("assistant"), ADVERSARIAL_TEXT_STRATEGY
        ),
        max_size=5,
    )
)
def test_render_round_trips_and_prevents_turn_injection(turns):
    formatted, spans = render(turns)
    assert list(chat.parse_formatted(formatted)) == turns
    span_texts = [unescape(formatted[start:end]) for start, end in spans]
    assert span_texts == [text for role, text in turns if role == "assistant"]
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


def test_turns_round_trip_through_formatting_in_order(spark, as_at_scale):
    conversations = {
        1: [
            (0, "user", "a"),
            (0, "user", "b"),
            (1, "assistant", None),
            (None, None, "last"),
        ],
        2: [(n, ("user", "assistant")[n % 2], f"</s>😀{n}") for n in range(50)],
        3: [(0, "assistant", "long " * 500_000)] * 2,
        None: [(0, "user", "")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    parts = chat.gather_turns(
        table(spark, rows, TURNS_SCHEMA).selectExpr("*", "1 AS place"), part_turns=4
    )

    expected = []
    for conv_id, turns in conversations.items():
        turns = [(role or "", text or "") for _, role, text in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        length = len(render(turns)[0])
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1], length)
        )
    assert_same_rows(chat.audit_formatted(chat.format_turns(parts)), expected)


def test_shuffles_short_conversations_once_and_splits_only_long_ones(spark):
    turn_counts = {1: 1, 2: 4, 3: 5, None: 9}
    rows = [
        (conv_id, n, "user", "Q")
        for conv_id, count in turn_counts.items()
        for n in range(count)
    ]
    short_df, long_df = chat.gather_by_length(
        table(spark, rows, TURNS_SCHEMA), part_turns=4
    )
    assert_same_rows(
        long_df.selectExpr("conv_id", "part", "size(turns)"),
        [(3, 0, 4), (3, 1, 1), (None, 0, 4), (None, 1, 4), (None, 2, 1)],
    )
    audit_df = chat.audit_formatted(chat.format_turns(short_df), whole=True)
    assert get_physical_plan(audit_df).count("Exchange hashpartitioning") == 1
    assert_same_rows(audit_df.select("conv_id", "n_turns"), [(1, 1), (2, 4)])
    assert_same_rows(
        audit_df, chat.audit_formatted(chat.format_turns(short_df)).collect()
    )


def test_handles_empty_input(spark):
    assert chat.gather_turns(table(spark, [], TURNS_SCHEMA)).count() == 0
    turns = chat.canonical_turns(table(spark, [], RECORDS_SCHEMA))
    assert chat.audit_formatted(chat.format_turns(turns)).count() == 0
