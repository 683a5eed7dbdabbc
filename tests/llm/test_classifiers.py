"""Tests for the toxicity and quality classifiers. The abusive texts and the slang word "zorgblat" are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    junk,
    generate_prose,
    table,
    with_conflicting_columns,
    insert_words,
)
from tradespan.llm import jobs
from tradespan.llm.filters.label_model import ABSTAIN, fit_patterns
from tradespan.llm.filters.linear import Features, fit_linear, sigmoid
from tradespan.llm.filters.quality import fit_quality, score_quality
from tradespan.llm.filters.terms import find_terms, split_normalized_words
from tradespan.llm.filters.toxicity import fit_toxicity, score_toxicity
from tradespan.llm.tables import is_held_out, read_corpus_table, read_training_labels


def simulate_votes(accuracies):
    rng = np.random.default_rng(1)
    y_true = rng.random(20_000) < 0.3
    return y_true, (
        y_true[:, None] == (rng.random((len(y_true), len(accuracies))) < accuracies)
    ).astype(int)


def fit_from_votes(votes, correlated):
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    return fit_patterns(patterns, counts, np.full(len(counts), np.nan), correlated)


def score_texts(model, texts):
    return model.score(pa.array(texts)).field("score").to_numpy()


def test_label_model_estimates_accuracies_without_labels():
    accuracies = [0.95, 0.85, 0.75, 0.65, 0.5]
    _, votes = simulate_votes(accuracies)
    votes[::3, 1] = ABSTAIN
    model = fit_from_votes(votes, correlated=False)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.class_shares == pytest.approx([0.7, 0.3], abs=0.02)


def test_duplicate_labeling_function_is_not_double_counted():
    y_true, votes = simulate_votes([0.85, 0.85, 0.85, 0.85, 0.85, 0.7])
    votes = np.column_stack([votes, votes[:, 5]])
    correlated_model = fit_from_votes(votes, correlated=True)
    naive_model = fit_from_votes(votes, correlated=False)
    assert correlated_model.parents[6] == 5 or correlated_model.parents[5] == 6
    assert correlated_model.accuracies[5] == pytest.approx(0.7, abs=0.02)
    assert ((correlated_model.posterior(votes) > 0.5) == y_true).mean() > (
        (naive_model.posterior(votes) > 0.5) == y_true
    ).mean()


def test_fit_linear_recovers_weights_from_soft_targets():
    dense = np.random.default_rng(2).random((2_000, 4)) < 0.3
    weights = np.array([3, -2, 1, 0])
    features = Features(len(dense), *np.nonzero(dense), np.ones(dense.sum()))
    scorer = fit_linear(
        features, sigmoid(dense @ weights - 1), 4, penalty=1e-3, default=sigmoid(-1)
    )
    assert [*scorer.weights, scorer.bias] == pytest.approx([*weights, -1], abs=0.01)


def test_find_terms_matches_words_and_stems():
    words = split_normalized_words(
        pa.array(["Zorg!", "zorgs, zorgs", "«zorgs»—Zorgish", "razorg"])
    )
    _, matches = find_terms(words, ["zorg", "zorg*", "zorg**"])
    assert matches.fields()["features"].to_pylist() == [[0], [1], [1, 2], []]


def test_toxicity_learns_slang_from_labels_without_flagging_benign_words(spark):
    variants = [f"zorgblat{suffix}" for suffix in ("", "en", "ig", "ung", "er", "ski")]
    slang_texts = [
        insert_words(
            generate_prose(seed, 90), [variants[(seed + n) % 6] for n in range(3)]
        )
        for seed in range(40)
    ]
    near_duplicates = [f"{slang_texts[0]} marmalade {i}" for i in range(12)]
    texts = [
        *slang_texts,
        *near_duplicates,
        *(
            generate_prose(seed, 90) + " vile" * (seed < 130)
            for seed in range(100, 500)
        ),
    ]
    labels = [
        (doc_id, int(doc_id < 52)) for doc_id in range(len(texts)) if doc_id % 4
    ] + [(1, 0), (4, None), (None, 1), (5, 1)]
    model = fit_toxicity(
        create_documents_df(spark, texts),
        table(spark, labels, "doc_id bigint, label int"),
    )
    clean_texts = [
        generate_prose(900, 90) + " marmalade vile",
        generate_prose(901, 40_000),
    ]
    assert (score_texts(model, clean_texts) < 0.5).all()
    assert (
        score_texts(
            model,
            [f"{text} Zorgblatisch, “zorgblatlos” ZORGBLATTE!" for text in clean_texts],
        )
        > 0.5
    ).all()


def test_toxicity_handles_edge_case_rows_without_labels(spark):
    toxic_texts = [
        insert_words(generate_prose(seed, 60), ["you idiot", "worthless", "scum"], seed)
        for seed in range(12)
    ]
    toxic_texts.append(generate_prose(50, 60_000) + " you idiot, worthless scum")
    texts = [*toxic_texts, *EDGE_CASE_TEXTS, *map(junk, range(40)), "same", "same"]
    ids = [None, *range(len(texts) - 3), 999, 999]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, ids),
        "score",
        "predicted",
        "label",
        "votes",
        "target",
    )
    actual = score_toxicity(docs, fit_toxicity(docs, max_training_rows=50)).collect()
    assert len(actual) == len(texts) and all(0 <= row.score <= 1 for row in actual)
    assert all(row.predicted == ("idiot" in (row.text or "")) for row in actual)


def test_quality_handles_edge_case_rows(spark):
    clean_texts = [generate_prose(seed, 10 + seed) for seed in range(150)] + [
        generate_prose(200, 60_000)
    ]
    texts = [
        *clean_texts,
        *map(junk, range(24)),
        *EDGE_CASE_TEXTS,
        clean_texts[0],
        clean_texts[0],
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [None, *range(len(texts) - 3), 999, 999]),
        "score",
        "kept",
        "votes",
    )
    actual = score_quality(docs, fit_quality(docs)).collect()
    assert len(actual) == len(texts)
    assert all(
        row.kept == (row.text in clean_texts)
        for row in actual
        if row.text not in EDGE_CASE_TEXTS
    )
    assert {row.score for row in actual if not (row.text or "").strip()} == {0}


@pytest.mark.parametrize("n_texts", [0, 200])
def test_no_rows_dropped_from_clean_or_empty_corpus(spark, n_texts):
    docs = create_documents_df(
        spark, [generate_prose(seed, 1 + seed) for seed in range(n_texts)]
    )
    unseen_texts = [generate_prose(999, 80)]
    toxicity_model = fit_toxicity(docs)
    quality_model = fit_quality(docs)
    assert (
        score_quality(score_toxicity(docs, toxicity_model), quality_model)
        .filter("kept and predicted = 0")
        .count()
        == n_texts
    )
    assert (
        score_texts(toxicity_model, unseen_texts)
        < 0.5
        < score_texts(quality_model, unseen_texts)
    )


def test_toxicity_accuracy_and_precision_on_held_out_set(spark, sample_source):
    labels_df = read_corpus_table(spark, sample_source, "labels")
    assert (
        read_training_labels(spark, sample_source, "toxic")
        .filter(is_held_out())
        .isEmpty()
    )
    actual = collect_by_id(
        jobs.toxicity_scores(spark, sample_source)
        .filter("held_out")
        .join(labels_df, "doc_id")
    ).values()
    assert np.mean([row.predicted == row.toxic for row in actual]) >= 0.93
    assert np.mean([row.toxic for row in actual if row.predicted]) >= 0.8


def test_quality_accuracy_on_unseen_labels(spark, sample_source):
    labels_df = read_corpus_table(spark, sample_source, "labels")
    actual = collect_by_id(
        jobs.quality_scores(spark, sample_source).join(labels_df, "doc_id")
    ).values()
    assert np.mean([row.kept == row.quality for row in actual]) >= 0.97
