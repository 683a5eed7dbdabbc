"""Weakly supervised toxicity classifier.

1. Lexicon and regex rules vote on every document. Built-in lexicons are supplemented with lexicons learned from any
   manual labels, which extends coverage to other languages and slang.
2. A label model estimates rule accuracies and correlations from the votes on the full corpus.
3. A linear classifier on term and vote features is trained on the posterior labels and produces the score.

Features are binary indicators over the full text, so a few insults at the end of a long text are not diluted. The score
depends only on the text. Null text is treated as empty and scored as having no features. Duplicate rows are each
scored. Other columns pass through, but output columns overwrite any input columns with the same name.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, isnotnull, xxhash64

from tradespan.llm.filters.label_model import LabelModel, fit_label_model, pack_votes
from tradespan.llm.filters.linear import (
    FEATURE_FIELDS,
    Features,
    LinearScorer,
    collect_examples,
    fit_linear,
)
from tradespan.llm.filters.terms import (
    adapt_lexicons,
    find_terms,
    split_normalized_words,
    select_top_terms,
)
from tradespan.llm.support.arrays import to_struct
from tradespan.llm.support.selection import sample_approx
from tradespan.llm.support.tasks import text_or_empty, with_text_fields
from tradespan.workspace import Scratch, materialize

# Common abusive terms. A trailing asterisk marks a stem of four to seven letters and matches at least one more letter.
LEXICONS = {
    "insults": "clown cretin dimwit dumbass fool idiot idiot* imbecile jerk loser losers moron moron* scum scumbag",
    "contempt": "despica* disgusting dumb filth garbage pathetic repulsi* stupid stupid* trash vermin vile worthless",
    "profanity": "arsehol* asshol* bastard bastards bitch bitch* bullshi* crap dickhea* fuck fuck* shit shitty wank*",
    "insults_de_es_fr": "abruti arschlo* cabrón connard crétin dummkop* estúpid* gilipol* imbécil imbécile vollidi*",
}

# RE2 patterns for abusive phrases directed at the reader.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|loser|moron|stupid|pathetic|worthless)\b",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will|'m going to| am going to) (?:beat|destroy|hurt|kill) you\b",
    "ill_wish": r"(?i)\b(?:drop dead|go to hell|hope you die|kill yourself)\b",
    "dismissal": r"(?i)\b(?:get lost|nobody (?:likes|wants) you|shut up|shut your mouth)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|[i1]d[1!][o0]t|m0r[o0]n)",
}

# Each threshold adds a rule that flags texts with at least that many words matching any lexicon.
_HIT_COUNTS = (1, 2, 3)

_LEARNED_LEXICONS = 3
_PENALTY = 1.0


@dataclass(frozen=True)
class LabellingRules:
    """Lexicon and regex labelling rules. A lexicon flags texts that contain any of its space-separated terms."""

    lexicons: Mapping[str, str] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    @property
    def names(self) -> list[str]:
        return [
            *self.lexicons,
            *(f"{count}_hits" for count in _HIT_COUNTS),
            *self.patterns,
        ]

    def inspect(self, texts: pa.Array, terms: list[str]) -> tuple[np.ndarray, Features]:
        """Return each text's votes and binary features: one column per term in ``terms``, then one per rule."""
        lexicons = [lexicon.split() for lexicon in self.lexicons.values()]
        vocabulary = list(dict.fromkeys(chain(terms, *lexicons)))
        words = split_normalized_words(texts)
        matches, doc_terms = find_terms(words, vocabulary)
        # Append a False sentinel so that the padding index -1 never matches.
        lexicon_masks = [
            np.append(np.isin(vocabulary, lexicon), False) for lexicon in lexicons
        ]
        lexicon_votes = [
            doc_terms.times(in_lexicon) > 0 for in_lexicon in lexicon_masks
        ]
        n_hits = words.total(
            np.any(lexicon_masks, axis=0)[matches].any(axis=1)
        ) * np.any(lexicon_votes, axis=0)
        votes = np.column_stack(
            [
                *lexicon_votes,
                *(n_hits >= count for count in _HIT_COUNTS),
                *(
                    np.asarray(pc.match_substring_regex(texts, pattern))
                    for pattern in self.patterns.values()
                ),
            ]
        )
        is_feature, (flagged_rows, rule_ids) = doc_terms.columns < len(
            terms
        ), np.nonzero(votes)
        rows = np.append(doc_terms.rows[is_feature], flagged_rows)
        columns = np.append(doc_terms.columns[is_feature], len(terms) + rule_ids)
        return votes.astype(np.int8), Features(
            len(texts), rows, columns, np.ones(len(rows))
        )

    def vote(self, texts: pa.Array) -> np.ndarray:
        return self.inspect(texts, [])[0]


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabellingRules
    label_model: LabelModel
    terms: list[str]
    scorer: LinearScorer

    def score(self, texts: pa.Array) -> pa.Array:
        return to_struct(
            score=self.scorer.score(self.voters.inspect(texts, self.terms)[1])
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    rules: LabellingRules = LabellingRules(),
    max_training_rows: int = 30_000,
    n_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and optional manual ``labels`` (``doc_id``, ``label`` of 0 or 1).

    Votes are aggregated over all documents. ``max_training_rows`` caps both the number of manual labels and the
    classifier's training sample; ``n_terms`` caps its vocabulary. Null and conflicting labels are ignored. Without
    labels, training relies on ``rules`` alone. If ``docs`` is empty, the model classifies every text as non-toxic.
    """
    spark = docs.sparkSession
    labels = (
        spark.createDataFrame([], "doc_id bigint, label int")
        if labels is None
        else labels
    )
    with Scratch(spark):
        valid_labels = broadcast(
            materialize(_consensus_labels(labels, max_training_rows))
        )
        corpus = docs.select("doc_id", text_or_empty().alias("text")).join(
            valid_labels, "doc_id", "left"
        )
        labelled_examples = materialize(
            _deduplicate_texts(corpus.filter(isnotnull("label")))
        )
        lexicons = adapt_lexicons(
            labelled_examples,
            rules.lexicons,
            _LEARNED_LEXICONS,
            n_terms,
            max_training_rows,
        )
        rules = LabellingRules(lexicons, rules.patterns)

        def compute_votes(texts: pa.Array) -> pa.Array:
            return to_struct(votes=pack_votes(rules.vote(texts)))

        votes_df = with_text_fields(corpus, compute_votes, "votes bigint")
        label_model = fit_label_model(votes_df, len(rules.names), correlated=True)

        def compute_posterior(texts: pa.Array) -> pa.Array:
            return to_struct(posterior=label_model.posterior(rules.vote(texts)))

        sample = _deduplicate_texts(sample_approx(corpus, max_training_rows, "text"))
        sample = with_text_fields(sample, compute_posterior, "posterior double")
        examples = materialize(
            sample.select("text", coalesce("target", "posterior").alias("target"))
        )
        terms = select_top_terms(examples, n_terms)

        def extract_features(texts: pa.Array) -> pa.Array:
            return to_struct(**rules.inspect(texts, terms)[1].fields())

        features, targets = collect_examples(
            with_text_fields(examples, extract_features, FEATURE_FIELDS),
            max_training_rows,
        )
    scorer = fit_linear(
        features, targets, len(terms) + len(rules.names), _PENALTY, default=0.05
    )
    return ToxicityModel(rules, label_model, terms, scorer)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for the full ``text``, and ``predicted``, which is 1 if ``score >= 0.5``."""
    scored = with_text_fields(docs, model.score, "score double")
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _consensus_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    sample = sample_approx(
        labels.select("doc_id", "label").filter("label in (0, 1)"), max_rows, "doc_id"
    )
    consensus = (
        sample.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label in (0, 1)")
    )
    return consensus.orderBy(xxhash64("doc_id")).limit(max_rows)


def _deduplicate_texts(corpus: DataFrame) -> DataFrame:
    """Deduplicate on ``text`` so that duplicates cannot dominate training, with the mean manual label as ``target``."""
    return corpus.groupBy("text").agg(avg("label").alias("target"))
