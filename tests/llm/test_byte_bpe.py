import base64
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tradespan.llm import jobs
from tradespan.llm.tokens.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from tradespan.llm.tokens.vocabularies import RANKS_FILE, resolve_tokenizer_path

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "expected", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file()


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split, resolve_tokenizer_path(None, RANKS_FILE).read_bytes().splitlines()
    )
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@settings(max_examples=150)
@given(st.lists(st.text(" \n\t  'stlehaé1.!日🙂", max_size=40), max_size=8))
def test_token_ids_match_tiktoken(codec, expected_ids, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_ties_merge_leftmost_and_exact_vocab_match_skips_merges():
    codec = BytePairCodec(SINGLE_BYTES | {b"aa": 256, b"xyz": 257})
    assert codec.encode(pa.array(["aaa", "xyz", "xyzx"])).to_pylist() == [
        [256, 97],
        [257],
        list(b"xyzx"),
    ]


def test_all_matrix_widths_and_long_input_path_match_tiktoken(codec, expected_ids):
    letters = "".join(filter(str.isalpha, generate_prose(1, 20_000)))
    texts = [letters[length : 2 * length] for length in range(300)] + [
        letters,
        "a" * 20_001,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_custom_split_pattern_can_match_across_spaces():
    ranks = SINGLE_BYTES | {b"a ": 256, b"a b": 257}
    pattern = r"[^,]+|,"
    assert BytePairCodec(ranks, pattern).encode(
        pa.array(["a b,a a b"])
    ).to_pylist() == [[257, 44, 256, 257]]


@pytest.mark.parametrize("ids", [[50_256], [-1], [None]])
def test_decode_rejects_unknown_token_ids(codec, ids):
    with pytest.raises(ValueError):
        codec.decode(pa.array([ids], pa.list_(pa.int32())))


def test_edge_case_rows_round_trip(spark, codec, expected_ids):
    texts = [*EDGE_CASE_TEXTS, generate_prose(2, 50_000), "twice", "twice"]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [None, *range(len(texts) - 3), 99, 99]),
        "ids",
        "decoded",
    )
    actual = decode_ids(encode_texts(docs, codec), codec).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert row.ids == expected_ids(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_empty_table_and_null_ids(spark, codec):
    assert encode_texts(create_documents_df(spark, []), codec).collect() == []
    assert (
        decode_ids(table(spark, [(None,)], "ids array<int>"), codec).first().decoded
        == b""
    )


def test_job_returns_expected_checksums(spark, sample_source, expected_ids):
    actual = collect_by_id(jobs.byte_bpe_round_trip(spark, sample_source))
    docs = pq.read_table(f"{sample_source}/documents.parquet").to_pylist()
    assert len(actual) == len(docs)
    for doc in docs:
        ids = expected_ids(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        assert tuple(actual[doc["doc_id"]]) == (doc["doc_id"], len(ids), *digests)
