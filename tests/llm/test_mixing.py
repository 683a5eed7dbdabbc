import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tradespan.llm import jobs
from tradespan.llm.mixing import (
    TemperedWeights,
    allocate_budget,
    balance_corpus,
    sample_mixture,
    rake,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, source string, lang string, topic int, n_tokens bigint"
)


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(1)
    sources = rng.choice(["web", "books", None], 30_000, p=[0.7, 0.2, 0.1])
    is_english = rng.random(len(sources)) < np.where(sources == "web", 0.8, 0.5)
    columns = (
        sources,
        np.where(is_english, "en", "de"),
        rng.binomial(2, 0.4, 30_000),
        rng.integers(1, 200, 30_000),
    )
    return table(
        spark,
        [
            (doc_id, "", *row)
            for doc_id, row in enumerate(zip(*(c.tolist() for c in columns)))
        ],
        DOCUMENTS_SCHEMA,
    )


def sum_tokens_by(df, dimension, weight_expr, token_col="n_tokens"):
    return dict(
        df.groupBy(dimension)
        .agg(F.sum(col(token_col) * expr(weight_expr).cast("double")))
        .collect()
    )


def test_raking_matches_both_marginals_and_preserves_odds_ratio():
    available = np.array([400.0, 100, 200, 300])
    row_marginal = (np.array([0, 0, 1, 1]), np.array([50.0, 50]))
    col_marginal = (np.array([0, 1, 0, 1]), np.array([30.0, 70]))
    a, b, c, d = available * rake(available, [row_marginal, col_marginal])
    assert (a + b, a + c, a + b + c + d, a * d / (b * c)) == pytest.approx(
        (50, 30, 100, 6)
    )


def test_budget_allocation_is_capped_at_available_tokens():
    assert allocate_budget(
        90, np.array([1.0, 1, 2, 0]), np.array([100.0, 3, 100, 100])
    ).tolist() == [29, 3, 58, 0]


def test_expected_and_sampled_tokens_match_all_three_marginals(skewed):
    shares = {
        "source": {"web": 0.4, "books": 0.4, None: 0.2},
        "lang": {"en": 0.5, "de": 0.5},
    }
    mixed_df = sample_mixture(
        skewed, shares | {"topic": TemperedWeights(0)}, keep_share=0.3
    )
    budget = 0.3 * skewed.agg(F.sum("n_tokens")).first()[0]
    assert mixed_df.agg(F.max("probability")).first()[0] == 1
    for dimension, target_shares in (
        shares | {"topic": dict.fromkeys(range(3), 1 / 3)}
    ).items():
        target_tokens = {
            value: share * budget for value, share in target_shares.items()
        }
        assert sum_tokens_by(mixed_df, dimension, "probability") == pytest.approx(
            target_tokens, rel=1e-6
        )
        assert sum_tokens_by(mixed_df, dimension, "kept") == pytest.approx(
            target_tokens, rel=0.05
        )


def test_sampling_is_independent_of_partitioning_and_excludes_unlisted_values(skewed):
    baseline_df, repartitioned_df = (
        sample_mixture(df, {"lang": {"de": 1}}, 0.1).filter("kept")
        for df in (skewed, skewed.repartition(7))
    )
    assert collect_by_id(baseline_df) == collect_by_id(repartitioned_df)
    assert {row.lang for row in baseline_df.collect()} == {"de"}


def test_raises_when_max_cells_exceeded(skewed):
    with pytest.raises(ValueError):
        sample_mixture(skewed, {"doc_id": TemperedWeights(1)}, 0.5, max_cells=100)


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 50_000), "twice", "twice"]
    docs = create_documents_df(
        spark,
        texts,
        [None, *range(len(texts) - 3), 99, 99],
        [None] * 6 + ["web"] * (len(texts) - 6),
    )
    actual = balance_corpus(
        with_conflicting_columns(docs, "kept", "probability", "topic", "cell", "tokens")
    ).collect()
    assert len(actual) == len(texts) and all(
        0 <= row.probability <= 1 for row in actual
    )
    assert len({row.kept for row in actual if row.doc_id == 99}) == 1
    invalid_counts_df = table(
        spark,
        [(1, None, None, None, None, None), (2, "", "web", "en", 1, -5)],
        DOCUMENTS_SCHEMA,
    )
    assert [
        row.kept
        for row in sample_mixture(
            invalid_counts_df, {"source": TemperedWeights(0)}, 1
        ).collect()
    ] == [False, False]
    assert balance_corpus(create_documents_df(spark, [])).collect() == []


def test_job_samples_half_of_words_with_tempered_source_weights(spark, sample_source):
    mixed_df = jobs.source_mixture(spark, sample_source)
    available, expected = (
        sum_tokens_by(mixed_df, "source", weight_expr, "n_words")
        for weight_expr in ("1", "probability")
    )
    scale = (
        sum(available.values())
        / 2
        / sum(n_words**0.3 for n_words in available.values())
    )
    assert expected == pytest.approx(
        {source: scale * n_words**0.3 for source, n_words in available.items()},
        rel=1e-3,
    )
