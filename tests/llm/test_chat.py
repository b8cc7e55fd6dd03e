import hashlib
import random
from dataclasses import replace

import pytest

from chartledger.llm.chat import CONTROLS, format_conversations, decode_conversations
from chartledger.llm.queries import conversation_digests
from chartledger.llm.tables import CONVERSATIONS
from chartledger.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns, prose, read_sample_rows
from tests.llm.test_bpe import build_reference_encoder
from tests.support import collect_sorted_tuples


def create_turns_df(spark, rows):
    """Create a DataFrame of synthetic chat turns."""
    return create_small_df(spark, rows, CONVERSATIONS.schema)


def brute_force_digests(rows):
    normalized = [
        (conv, index is None, index or 0, role or "", text or "")
        for conv, index, role, text in rows
    ]
    expected = {}
    for conv_id in {row[0] for row in rows}:
        turns = [
            row[2:]
            for row in sorted(row[1:] for row in normalized if row[0] == conv_id)
        ]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, assistant_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (full_text, assistant_text)
        )
        expected[conv_id] = (
            len(turns),
            full_digest,
            len(assistant_text),
            assistant_digest,
        )
    return expected


@pytest.mark.parametrize("learn_to_stop", [False, True])
def test_segments_are_encoded_separately_with_assistant_only_loss_mask(
    spark, tokenizer, learn_to_stop
):
    input_df = create_turns_df(
        spark, [(1, 1, "assistant", " there"), (1, 0, "user", "hello")]
    )
    encode = build_reference_encoder(tokenizer)
    start_id, separator_id, end_id = map(
        replace(tokenizer, reserved=CONTROLS).reserved_id, CONTROLS
    )
    prompt = [start_id, *encode("user"), separator_id, *encode("hello"), end_id]
    prompt += [start_id, *encode("assistant"), separator_id]
    loss_mask = [False] * len(prompt) + [True] * len(encode(" there")) + [learn_to_stop]
    formatted_df = format_conversations(
        input_df, tokenizer, learn_to_stop=learn_to_stop
    )
    assert collect_sorted_tuples(formatted_df) == [
        (1, 0, [*prompt, *encode(" there"), end_id], loss_mask)
    ]


def test_content_cannot_inject_control_tokens(spark, tokenizer):
    rng = random.Random(0)
    fragments = [*CONTROLS, "\\", "<", "turn>", "/", "says>", "\n", "é"]
    rows = [
        (
            conv_id,
            0,
            *("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(2)),
        )
        for conv_id in range(500)
    ]
    decoded_df = decode_conversations(
        format_conversations(create_turns_df(spark, rows), tokenizer), tokenizer
    )
    for conv_id, formatted, turns in collect_sorted_tuples(
        decoded_df, "conv_id", "formatted", "turns"
    ):
        assert [formatted.count(control) for control in CONTROLS] == [1, 1, 1]
        assert turns == [rows[conv_id][2:]]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_and_long_conversations_round_trip(spark, sample_dir, tokenizer):
    rows = read_sample_rows(sample_dir, "conversations", *CONVERSATIONS.columns)
    rows += [
        (-1, None, "assistant", "last"),
        (-1, 2, "assistant", None),
        (-1, 2, None, "who"),
    ]
    rows += [(-1, 1, "assistant", text) for text in ("b\\", "a</turn>", "b\\", "")]
    rows += [(None, 0, "user", prose("long", 200_000)), (None, 1, "assistant", "𠮷")]
    rows += [(-2, turn // 3 * 7, "assistant", f"line {turn}") for turn in range(5000)]
    digests = conversation_digests(
        with_conflicting_columns(create_turns_df(spark, rows)), tokenizer
    ).collect()
    assert {row.conv_id: row[1:5] for row in digests} == brute_force_digests(rows)


def test_long_conversation_is_split_into_bounded_parts(spark, tokenizer):
    rows = [(1, turn * 1000, "user", str(turn)) for turn in range(7)] + [
        (2, 10**9, "user", "x")
    ]
    formatted_df = format_conversations(
        create_turns_df(spark, rows), tokenizer, turns_per_part=3
    )
    assert collect_sorted_tuples(
        decode_conversations(formatted_df, tokenizer), "conv_id", "part", "turns.text"
    ) == [
        (1, 0, ["0", "1", "2"]),
        (1, 1, ["3", "4", "5"]),
        (1, 2, ["6"]),
        (2, 0, ["x"]),
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        collect_sorted_tuples(
            conversation_digests(create_turns_df(spark, []), tokenizer)
        )
        == []
    )
