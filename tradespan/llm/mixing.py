"""Sample a corpus to match target token proportions across several dimensions, such as source and language.

Spark sums the tokens in each cell (a stratum, or combination of dimension values). Iterative proportional fitting
(raking) then adjusts the cell weights to each dimension's marginal in turn. Weights are sampling probabilities, so they
are capped at 1 and no document is upsampled. The small cell table is broadcast to avoid shuffling the documents.

Null is a valid dimension value, and null or negative token counts are treated as 0. Sampling hashes ``doc_id`` and
``text``, so duplicate rows are kept or dropped together and task retries are deterministic. Other columns pass through,
except that the output columns replace any of the same name.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, struct

from tradespan.llm.support.arrays import hash_strings, offsets_to_row_indices, to_struct
from tradespan.llm.support.pieces import split_words
from tradespan.llm.support.selection import uniform_draw
from tradespan.llm.support.tasks import with_text_fields

_MAX_ITERATIONS = 1_000
_TOLERANCE = 1e-9
_MAX_WEIGHT = 1e6

_CONTENT_WORD_LETTERS = 9


@dataclass(frozen=True)
class TemperedWeights:
    """Weight each value by its token count raised to ``exponent``: 1 keeps current proportions, 0 makes them equal."""

    exponent: float


# Either explicit weights by value (unlisted values get 0) or weights derived from token counts.
Target = Mapping[object, float] | TemperedWeights


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    tokens: str = "n_tokens",
    seed: int = 1,
    max_cells: int = 1_000_000,
) -> DataFrame:
    """Add a sampling ``probability`` and a ``kept`` flag to each document, targeting ``keep_share`` of all ``tokens``.

    ``targets`` maps each dimension column to its weights. A value with too few tokens to meet its target is sampled in
    full, and the shortfall is redistributed to the other values. If targets conflict, the last dimension is matched
    most closely. Raises ``ValueError`` if there are more than ``max_cells`` cells.
    """
    cell = struct(*targets)
    totals = docs.groupBy(cell.alias("cell")).agg(
        F.sum(greatest(tokens, lit(0))).cast("double").alias("tokens")
    )
    cells = totals.orderBy("cell").limit(max_cells + 1).toArrow()
    if len(cells) > max_cells:
        raise ValueError(
            f"more than {max_cells} combinations of {', '.join(targets)}; use coarser values"
        )
    cell_tokens = cells["tokens"].to_numpy()
    marginals = []
    for values, target in zip(
        cells["cell"].combine_chunks().flatten(), targets.values()
    ):
        encoded = values.dictionary_encode(null_encoding="encode")
        codes = encoded.indices.to_numpy()
        tokens_per_value = np.bincount(codes, cell_tokens)
        if isinstance(target, TemperedWeights):
            weights = tokens_per_value**target.exponent
        else:
            weights = np.array(
                [target.get(value, 0) for value in encoded.dictionary.to_pylist()],
                float,
            )
        marginals.append(
            (
                codes,
                allocate_budget(
                    keep_share * cell_tokens.sum(), weights, tokens_per_value
                ),
            )
        )

    join_key, prob_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("cell", "probability")
    )
    cell_probs = cells.set_column(1, "tokens", [rake(cell_tokens, marginals)])
    cell_probs_df = docs.sparkSession.createDataFrame(cell_probs, totals.schema).toDF(
        join_key, prob_col
    )
    joined = docs.join(broadcast(cell_probs_df), cell == col(join_key), "left")
    output_cols = {
        "probability": col(prob_col),
        "kept": uniform_draw(seed, "doc_id", "text") < col(prob_col),
    }
    return joined.withColumns(output_cols).drop(join_key, prob_col)


def balance_corpus(
    docs: DataFrame, keep_share: float = 0.5, n_topics: int = 8
) -> DataFrame:
    """Downsample dominant topics, languages and sources with ``sample_mixture``, using word counts as token counts."""
    targets = {
        "topic": TemperedWeights(0.5),
        "lang": TemperedWeights(0.7),
        "source": TemperedWeights(0.3),
    }
    return sample_mixture(
        with_words_and_topic(docs, n_topics), targets, keep_share, tokens="n_words"
    )


def allocate_budget(
    budget: float, weights: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, capping each allocation at its ``capacity``."""
    allocations = np.zeros(len(weights))
    eligible = np.flatnonzero(weights > 0)
    allocation_order = eligible[np.argsort(capacity[eligible] / weights[eligible])]
    for idx, remaining_weight in zip(
        allocation_order, np.cumsum(weights[allocation_order][::-1])[::-1]
    ):
        allocations[idx] = min(capacity[idx], budget * weights[idx] / remaining_weight)
        budget -= allocations[idx]
    return allocations


def rake(
    cell_tokens: np.ndarray, marginals: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Fit cell sampling probabilities. Each marginal is a dimension's (code per cell, target tokens per code) pair."""
    weights = np.ones(len(cell_tokens))
    for _ in range(_MAX_ITERATIONS):
        prev_probs = np.minimum(weights, 1)
        for codes, targets in marginals:
            expected_tokens = np.bincount(codes, cell_tokens * np.minimum(weights, 1))
            factors = np.divide(
                targets,
                expected_tokens,
                out=np.zeros(len(targets)),
                where=expected_tokens > 0,
            )
            weights = np.minimum(weights * factors[codes], _MAX_WEIGHT)
        if np.allclose(prev_probs, np.minimum(weights, 1), rtol=0, atol=_TOLERANCE):
            break
    return np.minimum(weights, 1)


def with_words_and_topic(docs: DataFrame, n_topics: int) -> DataFrame:
    """Add ``n_words`` and ``topic`` columns to a corpus that has no token counts or topic labels.

    Long words are hashed into ``n_topics`` buckets. A text's topic is its most frequent bucket, with ties going to the
    lowest, or null if it has no long words. Texts with similar vocabulary tend to get the same topic. This is a
    heuristic, not a classifier: use real topic labels when available.
    """

    def compute_features(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        buckets = (hash_strings(words.distinct) % np.uint64(n_topics)).astype(np.int64)
        is_content = (
            np.asarray(pc.utf8_length(words.distinct)) >= _CONTENT_WORD_LETTERS
        )[words.ids]
        flat_indices = (
            offsets_to_row_indices(words.offsets)[is_content] * n_topics
            + buckets[words.ids[is_content]]
        )
        counts = np.bincount(flat_indices, None, len(texts) * n_topics).reshape(
            -1, n_topics
        )
        return to_struct(
            n_words=words.counts,
            topic=pa.array(counts.argmax(axis=1), pa.int32(), ~counts.any(axis=1)),
        )

    return with_text_fields(docs, compute_features, "n_words bigint, topic int")
