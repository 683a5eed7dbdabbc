import zlib
from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tradespan.llm import jobs
from tradespan.llm.support.arrays import lengths_to_offsets
from tradespan.llm.tokens import text_encoder
from tradespan.llm.tokens.stream_vbyte import pack, unpack
from tradespan.llm.tokens.text_encoder import TextEncoder
from tradespan.llm.tokens.token_files import read_token_files, write_token_files
from tradespan.llm.tokens.vocabularies import TOKENIZER_FILE, resolve_tokenizer_path


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder()


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(None, TOKENIZER_FILE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pack_produces_stream_vbyte_layout():
    control, data = pack(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 0x0100]), np.array([0, 5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0b01])]
    assert data.to_pylist() == [bytes([*range(1, 11), 0, 1])]


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1), max_size=11),
        max_size=6,
    )
)
def test_pack_unpack_round_trip(rows):
    values = np.array(list(chain(*rows)), np.uint32)
    counts = np.array(list(map(len, rows)), np.int64)
    assert (
        unpack(*pack(values, lengths_to_offsets(counts)), counts).tolist()
        == values.tolist()
    )


def test_unpack_rejects_truncated_record():
    with pytest.raises(ValueError):
        unpack(pa.array([b"\x05"]), pa.array([b"abc"]), np.array([2]))


@settings(max_examples=150)
@given(st.lists(st.text(" \n\t  'stlehaéß÷×1.,!日🙂", max_size=40), max_size=8))
def test_segment_deduplication_preserves_token_ids(encoder, expected_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(expected_ids, texts)
    )


@pytest.mark.parametrize("limit", [0, 5_000, 10**9])
def test_token_ids_are_independent_of_cache_size(
    encoder, expected_ids, monkeypatch, limit
):
    monkeypatch.setattr(text_encoder, "_REMEMBERED_BYTES", limit)
    text_encoder._load.cache_clear()
    for texts in (
        [generate_prose(1, 100)],
        [],
        EDGE_CASE_TEXTS[1:],
        [generate_prose(2, 900), generate_prose(1, 200)],
        EDGE_CASE_TEXTS[1:],
    ):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
            map(expected_ids, texts)
        )


def test_tokenizer_with_normalizer_encodes_unsplit_texts():
    path = str(resolve_tokenizer_path(None, "word_bpe_49k.json"))
    texts = EDGE_CASE_TEXTS[1:]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert TextEncoder(path).encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_token_files_store_edge_case_rows_in_order(
    spark, tmp_path, encoder, expected_ids, end_id
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 50_000), "twice", "twice"]
    doc_ids = [None, -(2**62), *range(len(texts) - 4), 2**62 + 1, 2**62 + 1]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts[::-1], doc_ids[::-1]),
        "ids",
        "shard",
        "start",
        "n_tokens",
    )
    write_token_files(docs_df, str(tmp_path), encoder, end_id, shard_tokens=10_000)

    sequences = [expected_ids(text) + [end_id] for text in texts]
    expected = list(
        zip(
            doc_ids,
            accumulate(map(len, sequences), initial=0),
            map(len, sequences),
            sequences,
        )
    )
    assert (
        list(
            map(
                tuple, read_token_files(spark, str(tmp_path)).orderBy("start").collect()
            )
        )
        == expected
    )
    doc_ids_by_shard = [
        pq.read_table(path)["doc_id"].to_pylist()
        for path in sorted(tmp_path.glob("shards/*.parquet"))
    ]
    assert len(doc_ids_by_shard) > 1 and list(chain(*doc_ids_by_shard)) == doc_ids
    ranks = pq.read_table(tmp_path / "ranks").sort_by("rank").to_pylist()
    expected_frequencies = sorted(
        Counter(chain(*sequences)).items(), key=lambda item: (-item[1], item[0])
    )
    assert [
        (rank["token_id"], rank["occurrences"]) for rank in ranks
    ] == expected_frequencies


def test_empty_table(spark, tmp_path, encoder):
    write_token_files(create_documents_df(spark, []), str(tmp_path), encoder, 0)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_job_returns_offsets_and_checksums(spark, sample_source, expected_ids):
    docs = (
        pq.read_table(f"{sample_source}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    sequences = [np.array(expected_ids(text) + [0], "<u4") for text in docs["text"]]
    expected = zip(
        docs["doc_id"],
        accumulate(map(len, sequences), initial=0),
        map(len, sequences),
        map(zlib.crc32, sequences),
    )
    assert sorted(
        map(tuple, jobs.token_file_index(spark, sample_source).collect())
    ) == list(expected)
