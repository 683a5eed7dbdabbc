import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tradespan.llm import jobs
from tradespan.llm.tokens.unigram_counts import (
    UnigramModel,
    count_tokens,
    piece_log_probabilities,
)
from tradespan.llm.tokens.vocabularies import PIECE_MODEL_FILE, resolve_tokenizer_path


def viterbi(log_probabilities):
    """Return a reference token counter that runs Viterbi on the full text, without pre-tokenization or deduplication."""
    fallback_log_probability = min(log_probabilities.values(), default=0) - 10
    pieces = {bytes([byte]): fallback_log_probability for byte in range(256)} | {
        p.encode(): v for p, v in log_probabilities.items()
    }
    max_piece_length = max(map(len, pieces))

    def score_best_segmentation(text):
        data = f" {text}".encode() if text else b""
        best = [(0, 0)]
        for end in range(1, len(data) + 1):
            starts = (
                start
                for start in range(max(0, end - max_piece_length), end)
                if data[start:end] in pieces
            )
            best.append(
                min(
                    (
                        best[pos][0] + round(-4096 * pieces[data[pos:end]]),
                        best[pos][1] + 1,
                    )
                    for pos in starts
                )
            )
        return best[-1][1], -best[-1][0] / 4096

    return score_best_segmentation


def compute_token_counts(log_probabilities, texts):
    rows = (
        UnigramModel(log_probabilities).count(pa.array(texts, pa.string())).to_pylist()
    )
    return [(row["n_tokens"], row["log_probability"]) for row in rows]


def test_segmentation_prefers_highest_probability_then_fewest_tokens():
    pieces = {" ": -1, "a": -1, "b": -1, "ab": -3, "c": -1, "d": -1, "cd": -2}
    assert compute_token_counts(pieces, ["ab", "cd", "é", ""]) == [
        (3, -3),
        (2, -3),
        (3, -27),
        (0, 0),
    ]


@settings(max_examples=150)
@given(
    st.dictionaries(
        st.from_regex(r" {0,2}[abé]{1,4}| {1,3}", fullmatch=True),
        st.integers(-6, -1),
        max_size=25,
    ),
    st.lists(st.text("abé \n", max_size=30), max_size=8),
)
def test_counts_match_reference_viterbi(pieces, texts):
    assert compute_token_counts(pieces, texts) == list(map(viterbi(pieces), texts))


def test_count_tokens_handles_edge_case_rows(spark):
    pieces = piece_log_probabilities()
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 8_000), "twice", "twice"]
    model = UnigramModel(pieces)
    score_best_segmentation = viterbi(pieces)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None, *range(len(texts) - 3), 99, 99]),
        "n_tokens",
    )
    actual = count_tokens(docs_df, model).collect()
    assert len(actual) == len(texts)
    assert [(row.n_tokens, row.log_probability) for row in actual] == [
        score_best_segmentation(row.text) for row in actual
    ]
    assert count_tokens(create_documents_df(spark, []), model).collect() == []


def test_job_approximates_sentencepiece_token_count(spark, sample_source):
    actual = collect_by_id(jobs.token_counts(spark, sample_source))
    texts = pq.read_table(f"{sample_source}/documents.parquet")["text"].to_pylist()
    encoded = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(None, PIECE_MODEL_FILE))
    ).encode(texts)
    assert len(actual) == len(texts)
    assert sum(row.n_tokens for row in actual.values()) == pytest.approx(
        sum(map(len, encoded)), rel=0.05
    )
