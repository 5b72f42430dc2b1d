"""Test that formatted conversations round-trip exactly. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
from corpora import EDGE_CASE_TEXTS, generate_text, table, with_conflicting_columns
from hypothesis import given
from hypothesis import strategies as st
from support import collect_rows, collect_sorted_tuples

from tillhouse.llm.chat_format import (
    Template,
    conversation_digests,
    format_conversations,
    loss_mask,
)
from tillhouse.llm.vocabularies import load_tokenizer, resolve_tokenizer_path

TOKENIZER = resolve_tokenizer_path("byte_bpe_50k.json")
TURN_TYPES = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
CONTROL_TOKENS = [*Template().markers, "<|endoftext|>"]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"\\!<>\n a", "turn>", "</"]), max_size=6
).map("".join)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), max_size=4))
def test_escaping_is_reversible_and_leaves_no_control_tokens(turns):
    rendered, spans = Template().render(turns, ["<|endoftext|>"])
    assert Template().parse(rendered) == turns
    assert not any(
        token in rendered[start:end] for start, end in spans for token in CONTROL_TOKENS
    )


def test_loss_mask_selects_tokens_overlapping_a_span():
    token_offsets = np.array([(0, 2), (2, 3), (2, 3), (3, 6), (6, 7), (7, 9)])
    assert loss_mask(token_offsets, [(2, 3), (4, 4), (6, 8)]).tolist() == [
        0,
        1,
        1,
        0,
        1,
        1,
    ]


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(6)
    roles = ["system", "user", "assistant", "assistant", None, "</turn>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *CONTROL_TOKENS,
        "ends in <",
        "\\",
        generate_text(rng, 20_000),
    ]
    rows = [
        (n % 5 or None, n // 3, rng.choice(roles), t) for n, t in enumerate(texts * 4)
    ]
    rows += [
        (1, None, "assistant", "last"),
        (1, -4, "assistant", "first"),
        rows[0],
        rows[0],
    ]
    rows += [(9, turn, roles[turn % 3], generate_text(rng, 5)) for turn in range(300)]
    turns_df = with_conflicting_columns(table(spark, TURN_TYPES, rows))
    formatted_df = format_conversations(
        turns_df, TOKENIZER, part_turns=16, piece_characters=200
    )
    actual = {
        row[0]: row[1:5]
        for row in collect_sorted_tuples(conversation_digests(formatted_df, TOKENIZER))
    }
    expected = {}
    for conv_id in {row[0] for row in rows}:
        conv_turns = [
            (t is None, t, role or "", text or "")
            for c, t, role, text in rows
            if c == conv_id
        ]
        messages = [turn[2:] for turn in sorted(conv_turns)]
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected[conv_id] = (
            len(messages),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )
    assert actual == expected


def test_concatenated_chunks_match_unchunked_encoding(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f" turn {n} 😀 ") for n in range(9)]
    turns_df = table(spark, TURN_TYPES, rows)
    (unchunked,) = collect_rows(format_conversations(turns_df, TOKENIZER))
    chunked_df = format_conversations(
        turns_df, TOKENIZER, part_turns=4, piece_characters=30
    )
    chunks = collect_rows(chunked_df.orderBy("part", "piece"))
    assert len(chunks) > 3
    for column in ("text", "input_ids", "loss_mask"):
        assert [item for chunk in chunks for item in chunk[column]] == list(
            unchunked[column]
        )
    tokenizer = load_tokenizer(TOKENIZER, Template().markers)
    assert unchunked["input_ids"] == tokenizer.encode(unchunked["text"]).ids


def test_short_conversation_yields_one_row_regardless_of_turn_numbers(spark):
    turns = [(1023, "user"), (1024, "assistant"), (10**12, "user"), (None, "assistant")]
    rows = [(1, turn, role, "hello") for turn, role in turns]
    (conversation,) = collect_rows(
        format_conversations(table(spark, TURN_TYPES, rows), TOKENIZER)
    )
    assert Template().parse(conversation["text"]) == [
        (role, "hello") for _, role in turns
    ]


def test_empty_input_returns_no_digests(spark):
    formatted_df = format_conversations(table(spark, TURN_TYPES, []), TOKENIZER)
    assert conversation_digests(formatted_df, TOKENIZER).count() == 0
