"""Count tokens under a unigram model, using Viterbi segmentation over a trie of pre-tokens.

The best segmentation of a prefix does not depend on what follows it. Each task therefore builds a trie of the distinct
pre-tokens in a slice of texts, level by level, and computes the forward score once per node, regardless of how many
pre-tokens share it. A pre-token's count is read from its terminal node. No token ids are generated and no shuffle is
needed.

Each input row produces one output row, including duplicates. Null or empty text has zero tokens. Ties between equally
likely segmentations go to the one with the fewest pieces. Other columns pass through, but output columns overwrite any
with the same name.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tradespan.llm.support.arrays import (
    HashTable,
    get_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    to_struct,
)
from tradespan.llm.support.pieces import split_runs
from tradespan.llm.support.tasks import MEGABYTE, with_text_fields
from tradespan.llm.tokens.vocabularies import PIECE_MODEL_FILE, resolve_tokenizer_path

# A score packs the fixed-point negative log-probability into the high bits of an integer and the piece count into the
# low bits. Sums are exact, and the minimum score is the most likely segmentation with the fewest pieces.
_UNITS_PER_NAT = 1 << 12
_COUNT_BITS = 32

_ROOT_NODE = 0
_NONE = -1
_FALLBACK_PENALTY = 10.0
_MAX_SHARED_DEPTH = 256


class UnigramModel:
    """Pieces and their log-probabilities. Unmatched bytes fall back to single-byte tokens scored below every piece."""

    def __init__(self, log_probabilities: dict[str, float]) -> None:
        fallback_log_prob = (
            min(log_probabilities.values(), default=0.0) - _FALLBACK_PENALTY
        )
        pieces = {bytes([byte]): fallback_log_prob for byte in range(256)}
        pieces |= {
            piece.encode(): log_prob for piece, log_prob in log_probabilities.items()
        }
        # Each state is a prefix of a piece, and each transition appends one byte.
        states = {b"": _ROOT_NODE}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                states.setdefault(piece[:end], len(states))
        transitions = np.array(
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in states if prefix]
        )
        self._moves = HashTable(transitions, np.arange(1, len(states)), _NONE)
        self._piece_scores = np.full(len(states), _NONE, np.int64)
        for piece, log_prob in pieces.items():
            self._piece_scores[states[piece]] = (
                round(-log_prob * _UNITS_PER_NAT) << _COUNT_BITS | 1
            )

    @classmethod
    def from_file(cls, path: str | None = None) -> "UnigramModel":
        """Load the pieces of a SentencePiece model. Its text normalisation is not applied."""
        return cls(piece_log_probabilities(path))

    def count(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``n_tokens``, ``n_pre_tokens`` and ``log_probability`` for each text.

        As in SentencePiece, a space is prepended so that the first word is tokenized like any other.
        """
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        pre_tokens = split_runs(prefixed_texts)
        costs, counts = self._best_cuts(pre_tokens.distinct)
        return to_struct(
            n_tokens=pre_tokens.total(counts),
            n_pre_tokens=pre_tokens.counts,
            log_probability=-pre_tokens.total(costs) / _UNITS_PER_NAT,
        )

    def _best_cuts(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_byte_buffers(pre_tokens)
        lengths = np.diff(offsets)
        costs, counts = np.divmod(
            self._walk_trie(data, offsets, lengths <= _MAX_SHARED_DEPTH),
            1 << _COUNT_BITS,
        )
        for row in np.flatnonzero(lengths > _MAX_SHARED_DEPTH):
            score = self._walk_alone(data[offsets[row] : offsets[row + 1]].tobytes())
            costs[row], counts[row] = divmod(score, 1 << _COUNT_BITS)
        return costs, counts

    def _walk_trie(
        self, data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the terminal node score of each pre-token selected by ``mask``.

        Each node tracks its partial matches: pieces that start earlier in its prefix and may still be completed, each
        with the forward score at its start. Child nodes extend their parent's matches by one byte.
        """
        terminal_scores = np.zeros(len(mask), np.int64)
        active_rows = np.flatnonzero(mask)
        positions = offsets[active_rows]
        nodes = np.zeros(len(active_rows), np.int64)
        forward_scores = np.zeros(1, np.int64)
        match_offsets = np.zeros(2, np.int64)
        match_states = np.zeros(0, np.int64)
        match_scores = np.zeros(0, np.int64)
        while len(active_rows):
            # A new piece can also start at every node.
            match_states = np.insert(match_states, match_offsets[:-1], _ROOT_NODE)
            match_scores = np.insert(match_scores, match_offsets[:-1], forward_scores)
            match_offsets = match_offsets + np.arange(len(match_offsets))

            edges, nodes = np.unique(nodes << 8 | data[positions], return_inverse=True)
            parents = edges >> 8
            n_inherited = np.diff(match_offsets)[parents]
            inherited = concat_ranges(match_offsets[parents], n_inherited)
            next_states = self._moves.get(
                match_states[inherited] << 8 | np.repeat(edges & 0xFF, n_inherited)
            )
            is_valid = next_states != _NONE
            match_states = next_states[is_valid].astype(np.int64)
            match_scores = match_scores[inherited[is_valid]]
            match_offsets = lengths_to_offsets(is_valid)[
                lengths_to_offsets(n_inherited)
            ]

            piece_scores = self._piece_scores[match_states]
            candidate_scores = np.where(
                piece_scores == _NONE,
                np.iinfo(np.int64).max,
                match_scores + piece_scores,
            )
            forward_scores = np.minimum.reduceat(candidate_scores, match_offsets[:-1])

            is_terminal = positions + 1 == offsets[active_rows + 1]
            terminal_scores[active_rows[is_terminal]] = forward_scores[
                nodes[is_terminal]
            ]
            active_rows = active_rows[~is_terminal]
            positions = positions[~is_terminal] + 1
            nodes = nodes[~is_terminal]
        return terminal_scores

    def _walk_alone(self, pre_token: bytes) -> int:
        """Apply the same recurrence to one very long pre-token, whose trie levels would be too narrow to vectorize."""
        forward_score, matches = 0, []
        for byte in pre_token:
            extended = (
                (self._moves.get_one(state << 8 | byte), score)
                for state, score in [*matches, (_ROOT_NODE, forward_score)]
            )
            matches = [(state, score) for state, score in extended if state != _NONE]
            candidates = (
                (self._piece_scores.item(state), score) for state, score in matches
            )
            forward_score = min(
                score + piece_score
                for piece_score, score in candidates
                if piece_score != _NONE
            )
        return forward_score


def piece_log_probabilities(path: str | None = None) -> dict[str, float]:
    """Return the log-probability of each regular piece in a SentencePiece model, with space markers decoded.

    Unigram models store log-probabilities. BPE models store integer merge ranks instead, which are converted to
    probabilities using Zipf's law. The resulting token counts approximate the BPE model's but may not match exactly.
    """
    model = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(path, PIECE_MODEL_FILE))
    )
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in reserved_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / np.searchsorted(np.sort(-scores), -scores, "right")
        scores = np.log(weights / weights.sum())
    return {
        model.id_to_piece(piece_id).replace("▁", " "): score
        for piece_id, score in zip(ids, scores.tolist())
    }


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_tokens``, ``n_pre_tokens`` and ``log_probability`` for the most likely segmentation of each ``text``."""
    fields = "n_tokens bigint, n_pre_tokens bigint, log_probability double"
    return with_text_fields(docs, model.count, fields, 8 * MEGABYTE)
