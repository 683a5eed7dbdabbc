"""Extract terms (lowercase words and their stems) and learn lexicons from labelled texts.

A stem is the first four to seven letters of a longer word, followed by an asterisk. It matches inflected and compound
forms that are absent from the labelled texts. A stem with two asterisks must match two distinct words in a text, which
keeps it usable even if it occasionally matches a benign word.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log

from tradespan.llm.filters.linear import FEATURE_FIELDS, Features, collect_examples
from tradespan.llm.support.arrays import (
    get_byte_buffers,
    offsets_to_row_indices,
    to_strings,
    to_struct,
)
from tradespan.llm.support.pieces import Pieces, split_words
from tradespan.llm.support.tasks import (
    MEGABYTE,
    slice_batches_by_bytes,
    with_text_fields,
)

STEM_LENGTHS = range(4, 8)

# Replace non-alphanumeric ASCII with spaces. Latin-1 symbols, Unicode punctuation and emoji are also replaced,
# based on their UTF-8 lead byte and sequence length.
_PUNCTUATION_TO_SPACES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3, 0xF0: 4}

# Minimum log-likelihood ratios, in nats, for a term to become a candidate and to be added to a lexicon.
_MIN_EVIDENCE = 4.0
_MIN_LEXICON_EVIDENCE = 7.0


def split_normalized_words(texts: pa.Array) -> Pieces:
    """Tokenise texts into lowercase alphanumeric words."""
    data, offsets = get_byte_buffers(texts)
    data = _PUNCTUATION_TO_SPACES.take(data)
    for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
        data[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = ord(" ")
    words = split_words(to_strings(data, offsets))
    return replace(words, distinct=pc.utf8_lower(words.distinct))


def find_terms(words: Pieces, vocabulary: Sequence[str]) -> tuple[np.ndarray, Features]:
    """Return each distinct word's term indices in ``vocabulary`` (padded with -1) and a binary document-term matrix."""
    needs_two = np.array([term.endswith("**") for term in vocabulary], bool)
    lookup_keys = [term.replace("**", "*") for term in vocabulary]
    terms = _extract_terms(words)
    value_sets = (
        pa.array(lookup_keys, pa.string(), mask=needs_two == masked)
        for masked in (True, False)
    )
    matches = np.hstack(
        [
            _reshape_by_word(pc.index_in(terms, value_set, skip_nulls=True))
            for value_set in value_sets
        ]
    )
    return matches, _binarize_counts(_words_per_term(words, matches), 1 + needs_two)


def select_top_terms(examples: DataFrame, n_terms: int) -> list[str]:
    """Select up to ``n_terms`` terms from ``text`` that best predict a high ``target`` probability."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", 4 * MEGABYTE):
            words = split_normalized_words(batch["text"])
            terms = _extract_terms(words).dictionary_encode()
            n_words = _words_per_term(words, _reshape_by_word(terms.indices))
            for min_count, suffix in ((1, ""), (2, "*")):
                doc_terms = _binarize_counts(
                    n_words, np.full(len(terms.dictionary), min_count)
                )
                weights = (batch["target"].to_numpy(), np.ones(len(batch)))
                positive, total = (
                    doc_terms.column_totals(w, len(terms.dictionary)).astype(float)
                    for w in weights
                )
                names = pc.binary_join_element_wise(terms.dictionary, suffix, "")
                yield pa.record_batch(
                    {"term": names, "positive": positive, "total": total}
                ).filter(total > 0)

    positives, n_examples = examples.agg(F.sum("target"), count("*")).first()
    base_rate = ((positives or 0) + 1) / (n_examples + 2)
    counts = examples.select("text", "target").mapInArrow(
        count_terms, "term string, positive double, total double"
    )
    totals = counts.groupBy("term").agg(
        F.sum("positive").alias("positive"), F.sum("total").alias("total")
    )
    outcomes = (
        (col("positive"), base_rate),
        (col("total") - col("positive"), 1 - base_rate),
    )
    llr = F.round(
        sum(coalesce(n * log(n / col("total") / rate), lit(0)) for n, rate in outcomes),
        6,
    )
    candidates = totals.filter(
        (col("positive") / col("total") > (1 + base_rate) / 2) & (llr >= _MIN_EVIDENCE)
    )
    return [
        row.term
        for row in candidates.orderBy(llr.desc(), "term").limit(n_terms).collect()
    ]


def adapt_lexicons(
    examples: DataFrame,
    seed_lexicons: Mapping[str, str],
    n_new: int,
    n_terms: int,
    max_rows: int,
) -> dict[str, str]:
    """Fit lexicons of space-separated terms on ``examples`` with a binary ``target``.

    Terms found mostly in negative examples, such as ordinary words in another language, are pruned from
    ``seed_lexicons``. Each of ``n_new`` disjoint lexicons then greedily covers the remaining false negatives. A term
    is credited only for uncovered examples, which excludes words shared by near-duplicates of one flagged text.
    """
    seed_terms = list(chain.from_iterable(map(str.split, seed_lexicons.values())))
    terms = list(dict.fromkeys([*seed_terms, *select_top_terms(examples, n_terms)]))

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_struct(**find_terms(split_normalized_words(texts), terms)[1].fields())

    doc_terms, targets = collect_examples(
        with_text_fields(examples, extract_features, FEATURE_FIELDS), max_rows
    )
    negatives = doc_terms.column_totals(1 - targets, len(terms))
    benign = set(
        compress(terms, negatives > doc_terms.column_totals(targets, len(terms)))
    )
    lexicons = {
        name: " ".join(
            term for term in seed_lexicons[name].split() if term not in benign
        )
        for name in seed_lexicons
    }
    unused = ~np.isin(terms, seed_terms)
    false_negatives = targets * (
        doc_terms.times(~unused & ~np.isin(terms, list(benign))) == 0
    )
    base_rate = (false_negatives.sum() + 1) / (len(targets) + 2)
    for number in range(1, n_new + 1):
        uncovered, lexicon = false_negatives.copy(), []
        while unused.any():
            positives = doc_terms.column_totals(uncovered, len(terms))
            gains = _log_likelihood_ratio(positives, negatives, base_rate) * (
                unused & (positives > 2 * negatives + 2)
            )
            best = gains.argmax()
            if gains[best] < _MIN_LEXICON_EVIDENCE:
                break
            lexicon.append(terms[best])
            unused[best] = False
            uncovered[doc_terms.rows[doc_terms.columns == best]] = 0
        lexicons[f"learned_{number}"] = " ".join(lexicon)
    return lexicons


def _log_likelihood_ratio(
    positives: np.ndarray, negatives: np.ndarray, base_rate: float
) -> np.ndarray:
    rate = (positives + 1e-9) / (positives + negatives + 2e-9)
    return positives * np.log(rate / base_rate) + negatives * np.log(
        (1 - rate) / (1 - base_rate)
    )


def _words_per_term(words: Pieces, matches: np.ndarray) -> Features:
    """Count the distinct words that match each term in each text."""
    matched = np.flatnonzero((matches >= 0).any(axis=1)[words.ids])
    doc_words, _ = np.unique(
        offsets_to_row_indices(words.offsets)[matched] << 32 | words.ids[matched],
        return_counts=True,
    )
    term_ids = matches[doc_words & 0xFFFFFFFF]
    entries, counts = np.unique(
        (doc_words[:, None] >> 32 << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return Features(len(words.counts), entries >> 32, entries & 0xFFFFFFFF, counts)


def _binarize_counts(counts: Features, min_counts: np.ndarray) -> Features:
    mask = counts.values >= min_counts[counts.columns]
    return Features(
        counts.n_rows, counts.rows[mask], counts.columns[mask], np.ones(mask.sum())
    )


def _reshape_by_word(indices: pa.Array) -> np.ndarray:
    """Reshape indices from ``_extract_terms`` order into one row per word."""
    return indices.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1).T


def _extract_terms(words: Pieces) -> pa.Array:
    """Return all distinct words, followed by their stems of each length (null where a word is too short)."""
    lengths = pc.utf8_length(words.distinct)
    stems = (
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.distinct, 0, length),
            pc.if_else(pc.greater(lengths, length), "*", pa.scalar(None, pa.string())),
            "",
        )
        for length in STEM_LENGTHS
    )
    return pa.concat_arrays([words.distinct, *stems])
