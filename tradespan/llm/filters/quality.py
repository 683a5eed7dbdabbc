"""Weakly supervised quality classifier that requires no manual labels.

1. Overlapping heuristic rules each label a document as junk or prose, or abstain.
2. Expectation-maximisation estimates each rule's accuracy from the votes on the full corpus.
3. A linear model on hashed features is trained on the posterior labels, turning coarse votes into a continuous score.

The score depends only on the full text. Null texts and texts without words score 0. Duplicate rows are each scored.
Other columns pass through, but output columns overwrite any input columns with the same name.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tradespan.llm.filters.label_model import (
    ABSTAIN,
    FLAG,
    PASS,
    LabelModel,
    fit_label_model,
    pack_votes,
)
from tradespan.llm.filters.linear import (
    FEATURE_FIELDS,
    Features,
    LinearScorer,
    collect_examples,
    fit_linear,
)
from tradespan.llm.support.arrays import (
    hash_strings,
    offsets_to_row_indices,
    row_sums,
    splitmix64,
    to_struct,
)
from tradespan.llm.support.pieces import count_repeated_words, split_words
from tradespan.llm.support.selection import sample_approx
from tradespan.llm.support.tasks import text_or_empty, with_text_fields

# Each rule measures a fraction of a text's words. It votes prose at or below the first threshold,
# junk at or above the second, and abstains in between.
LABELLING_RULES = {
    "symbols": (0.05, 0.25),
    "no_letters": (0.10, 0.30),
    "capitals": (0.10, 0.35),
    "stacked_signs": (0.05, 0.25),
    "overlong": (0.05, 0.30),
    "irregular": (0.15, 0.30),
    "stutter": (0.05, 0.25),
    "commonest_word": (0.15, 0.28),
    "repeated_phrases": (0.20, 0.60),
    "small_vocabulary": (0.10, 0.50),
}

# RE2 patterns for the rules that count matching words. A regular word consists of letters with at most
# one punctuation mark on each side.
_WORD_PATTERNS = {
    "symbols": r"[#$%&*<=>\\^_{|}~]",
    "no_letters": r"^\PL+$",
    "capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "stacked_signs": r"[!?#$%&*=|~]{2}",
    "overlong": r"[!-~]{30}",
}
_REGULAR_WORD_PATTERN = r"^\pP?\pL[\p{Ll}\p{Lo}\pM'’、。-]*\pP?$"

N_BUCKETS = 1 << 16

_STEPS_PER_SHARE = 10
_MIN_FEATURE_SHARE = 0.03
_PENALTY = 1.0

# Pseudo-count added to each ratio's denominator, so that one unusual word does not get a short text flagged.
_SMOOTHING_WORDS = 5


@dataclass(frozen=True)
class QualitySignals:
    """Rule votes, scorer features and word counts, computed in one pass over a batch of texts."""

    votes: np.ndarray
    features: Features
    n_words: np.ndarray


def inspect(texts: pa.Array) -> QualitySignals:
    """Compute rule votes and hashed features: each text's frequent words and its rule ratios binned in 0.1 steps."""
    words = split_words(texts)
    n_words = words.counts
    occurrences = offsets_to_row_indices(words.offsets) << 32 | words.ids
    entries, frequencies = np.unique(occurrences, return_counts=True)
    entry_rows = entries >> 32
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, entry_rows, frequencies - 1)
    counts = {
        name: words.total(pc.match_substring_regex(words.distinct, regex))
        for name, regex in _WORD_PATTERNS.items()
    }
    counts |= {
        "irregular": n_words
        - words.total(pc.match_substring_regex(words.distinct, _REGULAR_WORD_PATTERN)),
        "stutter": row_sums(np.diff(occurrences, prepend=-1) == 0, words.offsets),
        "commonest_word": max_repeats,
        "repeated_phrases": count_repeated_words(words, 5),
        # By Heaps' law, prose with d distinct words rarely exceeds d ** 1.5 words in total.
        "small_vocabulary": np.maximum(
            0, n_words - np.bincount(entry_rows, None, len(texts)) ** 1.5
        ),
    }
    ratios = (
        np.column_stack([counts[name] for name in LABELLING_RULES])
        / (n_words + _SMOOTHING_WORDS)[:, None]
    )
    pass_thresholds, flag_thresholds = np.array(list(LABELLING_RULES.values())).T
    votes = np.select(
        [ratios >= flag_thresholds, ratios <= pass_thresholds], [FLAG, PASS], ABSTAIN
    )

    bin_rows, rule_ids, bins = np.nonzero(
        ratios[:, :, None] * _STEPS_PER_SHARE >= np.arange(1, _STEPS_PER_SHARE)
    )
    word_ratios = frequencies / (n_words + _SMOOTHING_WORDS)[entry_rows]
    is_frequent = word_ratios >= _MIN_FEATURE_SHARE
    word_hashes = hash_strings(words.distinct.take(entries[is_frequent] & 0xFFFFFFFF))
    buckets = np.append(
        splitmix64(rule_ids * _STEPS_PER_SHARE + bins), word_hashes
    ) % np.uint64(N_BUCKETS)
    values = np.append(np.ones(len(bins)), word_ratios[is_frequent])
    features = Features(
        len(texts),
        np.append(bin_rows, entry_rows[is_frequent]),
        buckets.astype(np.int64),
        values,
    )
    return QualitySignals(votes, features, n_words)


@dataclass(frozen=True)
class QualityModel:
    """Fitted quality classifier. In ``label_model``, label 1 is junk and ``accuracies`` follow ``LABELLING_RULES`` order."""

    label_model: LabelModel
    scorer: LinearScorer

    def score(self, texts: pa.Array) -> pa.Array:
        signals = inspect(texts)
        return to_struct(
            score=self.scorer.score(signals.features) * (signals.n_words > 0)
        )


def fit_quality(docs: DataFrame, max_training_rows: int = 30_000) -> QualityModel:
    """Fit a quality model on the ``text`` column of ``docs``.

    Votes are aggregated over all documents. ``max_training_rows`` caps the scorer's training sample. If ``docs`` is
    empty, the model passes every text that contains a word.
    """
    corpus = docs.select(
        text_or_empty().alias("text"), lit(None).cast("double").alias("label")
    )
    votes_df = with_text_fields(
        corpus,
        lambda texts: to_struct(votes=pack_votes(inspect(texts).votes)),
        "votes bigint",
    )
    label_model = fit_label_model(votes_df, len(LABELLING_RULES), correlated=False)

    def build_examples(texts: pa.Array) -> pa.Array:
        signals = inspect(texts)
        return to_struct(
            **signals.features.fields(), target=1 - label_model.posterior(signals.votes)
        )

    sample = sample_approx(corpus, max_training_rows, "text").distinct()
    examples = with_text_fields(
        sample, build_examples, f"{FEATURE_FIELDS}, target double"
    )
    scorer = fit_linear(
        *collect_examples(examples, max_training_rows),
        N_BUCKETS,
        _PENALTY,
        default=0.95,
    )
    return QualityModel(label_model, scorer)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` for the full ``text``, from 0 (junk) to 1 (prose), and a ``kept`` flag for ``score >= 0.5``."""
    return with_text_fields(docs, model.score, "score double").withColumn(
        "kept", col("score") >= 0.5
    )
