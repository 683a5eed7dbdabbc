"""Apply a tokenizer of the ``tokenizers`` library to whole slices of texts inside a task."""

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tradespan.llm.support.arrays import (
    get_byte_buffers,
    lengths_to_offsets,
    to_lists,
    to_strings,
)
from tradespan.llm.support.pieces import match_starts, split_runs
from tradespan.llm.support.tasks import MEGABYTE, slice_by_bytes
from tradespan.llm.tokens.vocabularies import TOKENIZER_FILE, resolve_tokenizer_path

_RUNS_PER_CALL = 128

# A process remembers the first runs that it meets, and with them the common ones. Others are encoded in every slice.
_REMEMBERED_BYTES = 32 * MEGABYTE


class TextEncoder:
    """A tokenizer that neither cuts, pads nor frames a text. It is taught any ``special_tokens`` that it lacks."""

    def __init__(
        self, path: str | None = None, special_tokens: Sequence[str] = ()
    ) -> None:
        # The post-processor goes too, because it may trim white space from the offsets.
        unwanted = dict.fromkeys(("truncation", "padding", "post_processor"))
        settings = (
            json.loads(resolve_tokenizer_path(path, TOKENIZER_FILE).read_bytes())
            | unwanted
        )
        tokenizer = Tokenizer.from_str(json.dumps(settings))
        tokenizer.add_special_tokens(list(special_tokens))
        self._definition = tokenizer.to_str()
        self._by_runs = _encodes_runs_independently(json.loads(self._definition))
        # A byte-level vocabulary spells each byte with one character; added tokens are spelt as they are.
        lengths = {
            number: len(token) for token, number in tokenizer.get_vocab().items()
        }
        for number, token in tokenizer.get_added_tokens_decoder().items():
            lengths[number] = len(token.content.encode())
        self.n_ids = max(lengths) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int32)
        self._token_bytes[list(lengths)] = list(lengths.values())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return _load(self._definition).tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        """The list of ids of each text. Where the tokenizer allows it, each distinct run is encoded only once."""
        if not self._by_runs:
            return to_lists(*self._encode_each(texts))
        runs = split_runs(texts, match_starts)
        return runs.chain(self._recall_or_encode(runs.distinct))

    def encode_with_offsets(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The list of ids of each text, and where each token starts and ends, in code points of all texts joined.

        A token that holds only some bytes of a character spans that character.
        """
        if not self._by_runs:
            encodings = self.tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                (encoding.ids for encoding in encodings), pa.list_(pa.int32())
            )
            spans = np.fromiter(
                chain.from_iterable(encoding.offsets for encoding in encodings),
                (np.int64, 2),
            )
            text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
            return ids, *(spans.T + text_starts[ids.value_parent_indices().to_numpy()])
        # Byte-level tokens tile their text, so their lengths give their offsets.
        ids = self.encode(texts)
        edges = lengths_to_offsets(self._token_bytes[ids.values.to_numpy()])
        inside_characters = np.flatnonzero(get_byte_buffers(texts)[0] >> 6 == 0b10)
        starts = edges[:-1] - np.searchsorted(inside_characters, edges[:-1], "right")
        return (
            ids,
            starts,
            edges[1:] - np.searchsorted(inside_characters, edges[1:], "left"),
        )

    def _recall_or_encode(self, runs: pa.Array) -> pa.Array:
        loaded = _load(self._definition)
        known_runs, known_ids = loaded.remembered or (
            runs[:0],
            self._encode_runs(runs[:0]),
        )
        merged = pa.concat_arrays([known_runs, runs]).dictionary_encode()
        ids = pa.concat_arrays(
            [known_ids, self._encode_runs(merged.dictionary[len(known_runs) :])]
        )
        if merged.dictionary.nbytes + ids.nbytes <= _REMEMBERED_BYTES:
            loaded.remembered = merged.dictionary, ids
        return ids.take(merged.indices[len(known_runs) :])

    def _encode_runs(self, runs: pa.Array) -> pa.Array:
        data, offsets = get_byte_buffers(runs)
        # Neighbouring runs share a call wherever the tokenizer would separate them again.
        is_cut = ~np.append(match_starts(data), False)[offsets] | (
            np.arange(len(offsets)) % _RUNS_PER_CALL == 0
        )
        ids, _ = self._encode_each(to_strings(data, offsets[is_cut]))
        return to_lists(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        calls = (part.to_pylist() for part in slice_by_bytes(texts, MEGABYTE // 16))
        answers = (
            self.tokenizer.encode_batch_fast(call, add_special_tokens=False)
            for call in calls
        )
        id_type = smallest_id_type(self.n_ids)
        rows = [
            np.array(encoding.ids, id_type) for encoding in chain.from_iterable(answers)
        ]
        return np.concatenate([np.zeros(0, id_type), *rows]), lengths_to_offsets(
            np.array(list(map(len, rows)), np.int64)
        )


def smallest_id_type(n_ids: int) -> np.dtype:
    """The little-endian unsigned type that holds every id of a vocabulary."""
    return np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")


@dataclass
class _CachedTokenizer:
    """What a process keeps of a tokenizer from one slice or task to the next: itself, and some runs with their ids."""

    tokenizer: Tokenizer
    remembered: tuple[pa.Array, pa.Array] | None = None


@lru_cache(maxsize=2)
def _load(definition: str) -> _CachedTokenizer:
    # A task owns one core. The library's own threads would only compete with other tasks, and each holds memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachedTokenizer(Tokenizer.from_str(definition))


def _encodes_runs_independently(settings: dict) -> bool:
    """Whether this is a plain byte-level tokenizer, whose ids for a run do not depend on the runs around it."""
    splitter = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and list(map(splitter.get, ("type", "use_regex", "add_prefix_space")))
        == ["ByteLevel", True, False]
        and not any(
            map(
                settings["model"].get,
                ("unk_token", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            re.search(r"[\s.,]", token["content"])
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in settings["added_tokens"]
        )
    )
