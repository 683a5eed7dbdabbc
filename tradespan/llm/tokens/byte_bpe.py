"""Byte-level byte-pair encoding (BPE) and decoding, with merges vectorized over padded NumPy matrices.

Each task buckets the distinct pre-tokens of a batch of texts by length into matrices, one pre-token per row. At each
step, every row merges its leftmost lowest-rank pair and shifts left to close the gap; finished rows are removed.
The token ids match those of tiktoken's ``encode_ordinary``. No shuffle is required.

Each input row produces one output row, including duplicates. Null text is treated as empty and produces no ids. Other
columns pass through, except that the output columns replace any of the same name.
"""

import base64
import heapq
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tradespan.llm.support.arrays import (
    HashTable,
    get_byte_buffers,
    lengths_to_offsets,
    to_binary,
    to_lists,
    to_struct,
    flatten_lists,
)
from tradespan.llm.support.pieces import Pieces, split_runs
from tradespan.llm.support.tasks import MEGABYTE, with_text_fields
from tradespan.llm.tokens.vocabularies import RANKS_FILE, resolve_tokenizer_path

# Pre-tokenization pattern for the default ranks: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)
_NO_MERGE = np.iinfo(np.int32).max
_SLICE_BYTES = 8 * MEGABYTE


class BytePairCodec:
    """A byte-level BPE codec in which each token's id is also the rank of the merge that produces it."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._pattern = pattern
        self._padding = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(self._padding)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._merges = HashTable(left << 32 | right, merged, _NO_MERGE)

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a codec from a file with one base64 token and its rank on each line."""
        lines = map(
            bytes.split,
            resolve_tokenizer_path(path, RANKS_FILE).read_bytes().splitlines(),
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        if self._pattern != SPLIT_PATTERN:
            return self._encode_matches(texts)
        # The default pattern never matches across runs, so each distinct run only needs to be matched once.
        runs = split_runs(texts)
        return runs.chain(self._encode_matches(runs.distinct))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Raises ``ValueError`` for an out-of-vocabulary id."""
        ids, offsets = flatten_lists(id_lists)
        in_range = (ids >= 0) & (ids < self._padding)
        if not in_range.all() or (tokens := self._tokens.take(ids)).null_count:
            raise ValueError("an id is null or not in the vocabulary")
        data, token_offsets = get_byte_buffers(tokens)
        return to_binary(data, token_offsets[offsets])

    def _encode_matches(self, texts: pa.Array) -> pa.Array:
        matches = list(
            map(
                regex.compile(self._pattern).findall,
                texts.to_numpy(zero_copy_only=False),
            )
        )
        offsets = lengths_to_offsets(
            np.fromiter(map(len, matches), np.int64, len(matches))
        )
        pre_tokens = Pieces.of(
            pa.array(chain.from_iterable(matches), pa.string()), offsets
        )
        return pre_tokens.chain(
            self._encode_pre_tokens(pre_tokens.distinct.cast(pa.binary()))
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        data, offsets = get_byte_buffers(pre_tokens)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # One id per byte, plus a trailing sentinel that all padded positions index. Merges leave padding behind.
        ids = np.append(self._byte_ids[data], np.int32(self._padding))
        vocab_ids = pc.index_in(pre_tokens, self._tokens).fill_null(-1).to_numpy()
        buckets = np.where(vocab_ids < 0, np.searchsorted(_MATRIX_WIDTHS, lengths), -1)
        ids[:-1][np.repeat(vocab_ids >= 0, lengths)] = self._padding
        ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        for bucket, width in enumerate(_MATRIX_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)[:, None]
            columns = np.arange(width)
            indices = np.where(
                columns < lengths[rows], starts[rows] + columns, len(data)
            )
            ids[indices] = self._merge_matrix(ids[indices])
        for row in np.flatnonzero(buckets == len(_MATRIX_WIDTHS)):
            ids[offsets[row] : offsets[row + 1]] = self._merge_long(
                ids[offsets[row] : offsets[row + 1]]
            )
        is_token = ids != self._padding
        return to_lists(ids[is_token], lengths_to_offsets(is_token)[offsets])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges.get(left.astype(np.int64) << 32 | right)

    def _merge_matrix(self, matrix: np.ndarray) -> np.ndarray:
        """Apply all BPE merges to each row. A padding column on each side gives every pair two neighbours."""
        merged = np.full_like(matrix, self._padding)
        row_idx = np.arange(len(matrix))
        ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=self._padding)
        ranks = self._ranks(ids[:, :-1], ids[:, 1:])
        while len(ids):
            pos = ranks.argmin(axis=1)
            best = ranks[np.arange(len(ids)), pos]
            active = best != _NO_MERGE
            merged[row_idx[~active], : ids.shape[1] - 2] = ids[~active, 1:-1]
            row_idx = row_idx[active]
            ids = ids[active]
            ranks = ranks[active]
            pos = pos[active]
            best = best[active]
            rows = np.arange(len(ids))
            before_merge = np.arange(ranks.shape[1]) < pos[:, None]
            ids = np.where(before_merge, ids[:, :-1], ids[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            ids[rows, pos] = best
            ranks[rows, pos - 1] = self._ranks(ids[rows, pos - 1], best)
            ranks[rows, pos] = self._ranks(best, ids[rows, pos + 1])
        return merged

    def _merge_long(self, byte_ids: np.ndarray) -> list[int]:
        """Apply BPE merges to one very long pre-token using a heap, avoiding the matrix method's quadratic time."""
        ids = [self._padding, *byte_ids.tolist(), self._padding]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        ranks = [
            _NO_MERGE,
            *self._ranks(byte_ids[:-1], byte_ids[1:]).tolist(),
            _NO_MERGE,
        ]
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], ranks[right] = rank, self._padding, _NO_MERGE
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                ranks[left] = self._merges.get_one(
                    ids[left] << 32 | ids[next_pos[left]]
                )
                if ranks[left] != _NO_MERGE:
                    heapq.heappush(heap, (ranks[left], left))
        return ids[1:-1]


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add the token ``ids`` of each full ``text``. Special token strings are encoded as ordinary text."""
    return with_text_fields(
        docs,
        lambda texts: to_struct(ids=codec.encode(texts)),
        "ids array<int>",
        _SLICE_BYTES,
    )


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add the ``decoded`` bytes of ``ids``, which may end mid-character. Null is treated as an empty list."""

    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return df.withColumn("decoded", arrow_udf(decode, "binary")("ids"))


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``ids`` and their ``decoded`` bytes in a single UDF pass, for verifying that the round trip is lossless."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return to_struct(ids=ids, decoded=codec.decode(ids))

    return with_text_fields(
        docs, round_trip, "ids array<int>, decoded binary", _SLICE_BYTES
    )
