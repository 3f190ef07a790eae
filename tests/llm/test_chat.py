"""Test that formatted chats round-trip exactly. All conversations here are synthetic."""

from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwing.llm import chat, jobs
from ledgerwing.llm.chat import (
    ChatTemplate,
    audit_chats,
    format_chats,
    extract_loss_text,
    parse_turns,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns, read_sample_rows
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

OTHER_TEMPLATE = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")
fragments = [
    "<",
    "\\",
    "turn>",
    "<turn>",
    "</turn>",
    "<\\/turn>",
    "<text>",
    "<|im_end|>",
]
fragments += ["\n", "🎁$1"]
tricky_texts = st.lists(st.sampled_from(fragments), max_size=6).map("".join)


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


def expected_digests(rows: list[tuple]) -> list[tuple]:
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    sortable_rows = [
        (str(c), turn is None, turn or 0, r or "", t or "", c) for c, turn, r, t in rows
    ]
    expected = []
    for conv_id, group in groupby(sorted(sortable_rows), key=lambda row: row[-1]):
        turns = [row[3:5] for row in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    return expected


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    rows = [
        (1, 9, "assistant", "B</turn>"),
        (1, 2, "user", "🎁?"),
        (1, 5, "assistant", "A"),
    ]
    chats_df = format_chats(
        add_conflicting_columns(make_turns_df(spark, rows), "formatted", "turns")
    )
    text = "<turn>user<text>🎁?</turn>\n<turn>assistant<text>A<text>B<\\/turn></turn>\n"
    assert collect_tuples(chats_df) == [
        (1, 0, None, text, [(text.index("A"), 1), (text.index("B"), 9)])
    ]
    assert (
        "Python" not in get_physical_plan(chats_df)
        and get_physical_plan(chats_df).count("Exchange") == 1
    )


@pytest.mark.parametrize("template", [ChatTemplate(), OTHER_TEMPLATE])
@settings(max_examples=3)
@given(
    st.lists(
        st.tuples(st.just("assistant") | tricky_texts, tricky_texts),
        min_size=60,
        max_size=100,
    )
)
@example(
    [
        ("user", r"\### Assistant: </turn> ok"),
        ("assistant", "<"),
        ("assistant", r"\turn>"),
    ]
)
def test_control_tokens_in_roles_and_texts_round_trip(spark, template, turns):
    turns_df = make_turns_df(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    text = F.col("formatted")
    spans = F.col("loss_spans")
    parsed_df = format_chats(turns_df, template).select(
        parse_turns(text, template), extract_loss_text(text, spans, template)
    )
    assert collect_tuples(parsed_df) == [
        (turns, "".join(t for role, t in turns if role == "assistant"))
    ]


def test_output_is_deterministic_for_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (1, n // 2, ["user", "assistant", None][n % 3], t)
        for n, t in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (1, None, "assistant", "last"),
        (1, -3, "system", "first"),
        (2, None, None, None),
    ]
    rows += [(None, 0, "assistant", "again")] * 2 + [(None, 900, "user", "later")]
    audit_df = audit_chats(make_turns_df(spark, rows).repartition(3))
    assert_same_rows(
        collect_tuples(audit_df.drop("formatted_chars")), expected_digests(rows)
    )


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = [(1, n, "assistant" if n % 3 else "user", f"say {n}") for n in range(3000)]
    turns_df = make_turns_df(spark, rows)
    parts = [row.formatted for row in format_chats(turns_df).collect()]
    assert len(parts) == 12 and max(part.count("<text>") for part in parts) == 256
    assert collect_tuples(audit_chats(turns_df)) == [
        (*expected_digests(rows)[0], sum(map(len, parts)))
    ]


@pytest.mark.parametrize("turns_per_part", [1, 7])
def test_formatted_text_is_independent_of_part_size(spark, monkeypatch, turns_per_part):
    monkeypatch.setattr(chat, "PARTS_PER_RUN", 3)
    turn_numbers = [*range(-9, 40), *range(1000, 20_000, 1000), None]
    roles = ["assistant"] * 9 + ["user"] + [None] * 3 + ["<turn>"] * 4
    rows = [
        (c, n, roles[i % 17], f"say {i}")
        for c in (1, None)
        for i, n in enumerate(turn_numbers)
    ]
    expected = "".join(
        "<turn>{}{}</turn>\n".format(
            (role or "").replace("<", "<\\"),
            "".join(f"<text>{row[3]}" for row in message),
        )
        for role, message in groupby(rows[: len(turn_numbers)], key=lambda row: row[2])
    )
    turns_df = make_turns_df(spark, rows)
    parts_df = format_chats(turns_df, turns_per_part=turns_per_part)
    sorted_parts = parts_df.orderBy("conv_id", F.asc_nulls_last("part")).collect()
    assert "".join(part.formatted for part in sorted_parts) == 2 * expected
    audit_df = audit_chats(turns_df, turns_per_part=turns_per_part)
    assert_same_rows(
        collect_tuples(audit_df),
        [(*digest, len(expected)) for digest in expected_digests(rows)],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(audit_chats(make_turns_df(spark, []))) == []


@pytest.mark.parametrize("marks", [("<a>", "<a>", "<b>"), ("###", "<a>", "<b>")])
def test_rejects_unescapable_control_tokens(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    ]
    audit_df = audit_chats(jobs.read_table(spark, sample_dir, "conversations"))
    assert_same_rows(
        collect_tuples(audit_df.drop("formatted_chars")), expected_digests(rows)
    )
