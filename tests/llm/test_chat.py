"""Tests for chat formatting and loss masking. All conversations are synthetic."""

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tradespan.llm import jobs
from tradespan.llm.tokens.chat import ChatEncoder, ChatTemplate, format_conversations
from tradespan.llm.tokens.chat_digests import conversation_digests

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_TOKENS = [*ChatTemplate().markers, *ChatTemplate().reserved]
FRAGMENTS = [*CONTROL_TOKENS, "\\", "<", "|", " ", "\n", "ok", "é", "🙂"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return ChatEncoder()


def encode_example(encoder, turns):
    (example,) = encoder.encode([turns]).to_pylist()
    return example | {
        "ids": np.array(example["ids"], int),
        "loss_mask": np.array(example["loss_mask"], bool),
    }


def expected_digests(records):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in records:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        digests[conv_id] = (
            conv_id,
            len(turns),
            turns_hash,
            len(assistant_text),
            loss_hash,
        )
    return digests


def collect_digests(df):
    return {
        conv_id: tuple(row)[:5] for conv_id, row in collect_by_id(df, "conv_id").items()
    }


def test_encodes_simple_conversation(encoder):
    example = encode_example(
        encoder, [("user", "Hi </s>"), ("assistant", "Hello there")]
    )
    assert (
        example["formatted"]
        == r"<|turn|>user<|says|>Hi <\/s><|end|><|turn|>assistant<|says|>Hello there<|end|>"
    )
    assert [tuple(span.values()) for span in example["spans"]] == [
        ("user", 20, 28),
        ("assistant", 60, 71),
    ]
    assert list(
        map(encoder.tokenizer.id_to_token, example["ids"][example["loss_mask"]])
    ) == ["Hello", "Ġthere"]


@settings(max_examples=200)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=5,
    )
)
def test_control_token_injection_cannot_alter_turns_or_loss_mask(encoder, turns):
    example = encode_example(encoder, turns)
    assert encoder.template.parse(example["formatted"]) == turns
    assert [example["formatted"].count(token) for token in CONTROL_TOKENS] == [
        len(turns)
    ] * 3 + [0] * 5
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert encoder.learned_text(example["ids"], example["loss_mask"]) == assistant_text


@pytest.mark.parametrize("markers", [(), ("«début»", "«dit»", "«fin»"), ("## Role ",)])
def test_ids_and_loss_masks_match_tokenizer_offsets(markers):
    template = ChatTemplate(*markers)
    encoder = ChatEncoder(template=template)
    texts = [
        text or ""
        for text in (
            *EDGE_CASE_TEXTS,
            *FRAGMENTS,
            *template.markers,
            generate_prose(1, 500),
        )
    ]
    conversations = [
        [],
        *(
            [("user", prompt), ("assistant", response)]
            for prompt, response in zip(texts[::-1], texts)
        ),
    ]
    for example in encoder.encode(conversations).to_pylist():
        encoding = encoder.tokenizer.encode(
            example["formatted"], add_special_tokens=False
        )
        assistant_spans = [
            (span["start"], span["end"])
            for span in example["spans"]
            if span["role"] == "assistant"
        ]
        mask = [
            any(start < tok_end and tok_start < end for start, end in assistant_spans)
            for tok_start, tok_end in encoding.offsets
        ]
        assert (example["ids"], example["loss_mask"]) == (encoding.ids, mask)


def test_control_strings_must_be_escapable():
    with pytest.raises(ValueError):
        ChatTemplate(end="\n")


def test_handles_edge_case_rows(spark, encoder, either_join):
    records = [
        (1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records += [
        (2, None, "assistant", "last"),
        (2, 5, None, "no role"),
        (2, 5, "user", "tie"),
        (2, -1, "user", None),
    ]
    records += [(3, 0, "assistant", "twice")] * 2 + [
        (None, 0, "user", "no id"),
        (4, 0, "assistant", generate_prose(1, 100_000)),
    ]
    turns_df = with_conflicting_columns(
        table(spark, records, TURNS_SCHEMA),
        "size",
        "total",
        "block",
        "ids",
        "conversation",
    )
    examples_df = format_conversations(turns_df, encoder)
    assert collect_digests(
        conversation_digests(examples_df, encoder)
    ) == expected_digests(records)


def test_oversized_conversation_is_split_losslessly(spark, encoder):
    records = [
        (None, turn // 3, ("user", "assistant")[turn % 2], generate_prose(turn, 30))
        for turn in range(300)
    ]
    records += [
        (None, None, "assistant", "no number"),
        (1, 10**12, "user", "late"),
        (1, 0, "user", "early"),
    ]
    turns_df = table(spark, records, TURNS_SCHEMA)
    examples_df = format_conversations(
        turns_df, encoder, max_bytes=2_000, turns_per_block=10
    )
    parts = examples_df.filter("conv_id is null").orderBy("block", "part").collect()
    unsplit = format_conversations(turns_df, encoder).filter("conv_id is null").first()
    assert (
        len({part.block for part in parts}) == 11
        and max(len(part.formatted) for part in parts) <= 2_000
    )
    for name in ("formatted", "ids", "loss_mask"):
        assert [value for part in parts for value in part[name]] == list(unsplit[name])
    assert collect_digests(
        conversation_digests(examples_df, encoder)
    ) == expected_digests(records)


def test_empty_table(spark):
    assert jobs.audit_chat_formatting(table(spark, [], TURNS_SCHEMA)).collect() == []


def test_job_round_trips_every_conversation(spark, sample_source):
    path = f"{sample_source}/conversations.parquet"
    records = zip(
        *pq.read_table(path, columns=["conv_id", "turn", "role", "text"])
        .to_pydict()
        .values()
    )
    assert collect_digests(
        jobs.audit_chat_formatting(spark.read.parquet(path))
    ) == expected_digests(records)
