"""Convert conversations to training examples: rendered text, token ids and a loss mask aligned by character offsets.

Each conversation is rendered in full and encoded once. For each turn included in the loss, binary search finds the
tokens whose offsets overlap that turn's text. Template markers are special tokens, so no token crosses a text boundary,
and texts are escaped to prevent marker injection.

Turns are ordered by ``turn`` with nulls last, then by role and text; duplicate rows become duplicate turns. A null role
or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tradespan.llm.support.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_lists,
    to_struct,
)
from tradespan.llm.support.tasks import MEGABYTE, slice_batches_by_bytes, text_or_empty
from tradespan.llm.tokens.text_encoder import TextEncoder
from tradespan.operators.skew import Lookup, lookup_join, get_shuffle_partitions

EXAMPLE_SCHEMA = (
    "conv_id bigint, is_whole boolean, block bigint, part int, formatted string, ids array<int>, "
    "loss_mask array<boolean>, spans array<struct<role: string, start: bigint, end: bigint>>"
)

Turn = tuple[str, str]

_SPANS_TYPE = pa.list_(
    pa.struct({"role": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# Encode conversations in batches of about this size, so that shared words are looked up only once per batch.
_BATCH_BYTES = 8 * MEGABYTE


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``begin``, the role, ``body``, the text and ``end``.

    The ``reserved`` strings are control tokens in other templates and tokenizers, and are escaped like the markers.
    Each control string must have at least two characters and no backslash.
    """

    begin: str = "<|turn|>"
    body: str = "<|says|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or "\\" in control
            for control in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs at least two characters and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.begin, self.body, self.end

    @cached_property
    def _escaped(self) -> re.Pattern:
        # Start every branch with a literal character so that the regex engine can skip other characters quickly.
        branches = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})"
            for text in (*self.markers, *self.reserved)
        )
        return re.compile("|".join([r"\\", *branches]))

    def escape(self, text: str) -> str:
        """Double each backslash, and insert one after the first character of each control string."""
        return self._escaped.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the rendered conversation, plus each turn's role and the half-open code point range of its text."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = self.begin + self.escape(role) + self.body
            text = self.escape(text)
            spans.append((role, offset + len(header), offset + len(header) + len(text)))
            parts.append(header + text + self.end)
            offset += len(parts[-1])
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse text produced by ``render`` back into turns."""
        turns = re.findall(
            "(.*?)".join(map(re.escape, self.markers)), formatted, flags=re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


class ChatEncoder:
    """Combines a chat template, a byte-level tokenizer extended with its markers, and the roles to train on."""

    def __init__(
        self,
        tokenizer_path: str | None = None,
        template: ChatTemplate = ChatTemplate(),
        target_roles: Sequence[str] = ("assistant",),
    ) -> None:
        self.template = template
        self._learned_roles = tuple(target_roles)
        self._texts = TextEncoder(tokenizer_path, template.markers)

    @property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, including the template markers. Models trained on the examples must use this tokenizer."""
        return self._texts.tokenizer

    def encode(self, conversations: Sequence[Iterable[Turn]]) -> pa.StructArray:
        """Encode each conversation as a struct of ``formatted``, ``ids``, ``loss_mask`` and ``spans``."""
        rendered = list(map(self.template.render, conversations))
        formatted = pa.array((text for text, _ in rendered), pa.string())
        spans = pa.array((spans for _, spans in rendered), _SPANS_TYPE)
        ids, token_starts, token_ends = self._texts.encode_with_offsets(formatted)

        roles, *bounds = spans.flatten().flatten()
        is_target = np.asarray(
            pc.is_in(roles, pa.array(self._learned_roles, pa.string()))
        )
        text_offsets = lengths_to_offsets(pc.utf8_length(formatted).to_numpy())[
            spans.value_parent_indices().to_numpy()
        ]
        starts, ends = (
            (bound.to_numpy() + text_offsets)[is_target] for bound in bounds
        )
        start_idx = np.searchsorted(token_ends, starts, "right")
        end_idx = np.searchsorted(token_starts, ends, "left")
        mask = np.zeros(len(token_starts), bool)
        mask[concat_ranges(start_idx, end_idx - start_idx)] = True
        masks = to_lists(mask, ids.offsets.to_numpy())
        return to_struct(
            formatted=formatted,
            ids=ids.cast(pa.list_(pa.int32())),
            loss_mask=masks,
            spans=spans,
        )

    def learned_text(self, ids: np.ndarray, loss_mask: np.ndarray) -> str:
        """Decode and unescape the tokens selected by the loss mask."""
        return self.template.unescape(
            self.tokenizer.decode(ids[loss_mask].tolist(), skip_special_tokens=False)
        )


def format_conversations(
    turns: DataFrame,
    encoder: ChatEncoder,
    max_bytes: int = MEGABYTE // 2,
    turns_per_block: int = 1024,
) -> DataFrame:
    """Build one ``EXAMPLE_SCHEMA`` row per conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation larger than ``max_bytes`` is not assembled in a single task. It is partitioned into blocks by turn
    number, then split at turn boundaries into parts of about that size. These rows have ``is_whole`` set to false;
    concatenating their texts, ids and masks in ``block`` and ``part`` order reproduces the full example.
    """
    marker_bytes = len("".join(encoder.template.markers).encode())
    normalized_turns = turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        col("turn").cast("bigint").alias("turn"),
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    ).withColumn("size", octet_length("role") + octet_length("text") + marker_bytes)
    conversation_sizes = normalized_turns.groupBy("conversation").agg(
        F.sum("size").alias("total")
    )
    oversized = Lookup.of(conversation_sizes.where(col("total") > max_bytes))
    blocks = lookup_join(normalized_turns, oversized, ["conversation"], "left").select(
        "conversation.conv_id",
        isnull("total").alias("is_whole"),
        when(isnull("total"), 0)
        .otherwise(floor(col("turn") / turns_per_block))
        .alias("block"),
        "turn",
        "role",
        "text",
        "size",
    )
    schema = to_arrow_schema(StructType.fromDDL(EXAMPLE_SCHEMA))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _batch_parts(_split_into_parts(batches, max_bytes)):
            keys = zip(*(part.place for part in parts))
            examples = encoder.encode([part.turns for part in parts]).flatten()
            yield from slice_batches_by_bytes(
                [pa.record_batch([*keys, *examples], schema=schema)],
                "formatted",
                MEGABYTE,
            )

    return (
        blocks.withColumn("block", coalesce("block", lit(np.iinfo(np.int64).max)))
        .repartition(get_shuffle_partitions(turns.sparkSession), "conv_id", "block")
        .sortWithinPartitions(
            "conv_id", "block", asc_nulls_last("turn"), "role", "text"
        )
        .drop("turn")
        .mapInArrow(encode_partition, EXAMPLE_SCHEMA)
    )


def decode_examples(examples: DataFrame, encoder: ChatEncoder) -> DataFrame:
    """Add the ``turns`` parsed from each example's text and the ``learned_text`` selected by its loss mask."""
    turns_type = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))

    def decode_batch(formatted: pa.Array, ids: pa.Array, masks: pa.Array) -> pa.Array:
        turns = [encoder.template.parse(text) for text in formatted.to_pylist()]
        ids_and_masks = (
            [np.asarray(row.values) for row in lists] for lists in (ids, masks)
        )
        targets = list(map(encoder.learned_text, *ids_and_masks))
        return pa.StructArray.from_arrays(
            [pa.array(turns, turns_type), pa.array(targets)], ["turns", "learned_text"]
        )

    return_type = "turns array<struct<role: string, text: string>>, learned_text string"
    decoded = arrow_udf(decode_batch, return_type)("formatted", "ids", "loss_mask")
    return examples.withColumns(
        {"turns": decoded["turns"], "learned_text": decoded["learned_text"]}
    )


@dataclass
class _ConversationPart:
    """Consecutive turns of a conversation, keyed by ``place``: (``conv_id``, ``is_whole``, ``block``, ``part``)."""

    place: tuple[int | None, bool, int, int]
    turns: list[Turn] = field(default_factory=list)
    n_bytes: int = 0


def _split_into_parts(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[_ConversationPart]:
    """Split each block of sorted rows into parts of at most ``max_bytes``. A turn over the limit gets its own part."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for block_key, block_rows in groupby(rows, lambda row: row[:3]):
        part = _ConversationPart((*block_key, 0))
        for *_, role, text, size in block_rows:
            if part.turns and part.n_bytes + size > max_bytes:
                yield part
                part = _ConversationPart((*block_key, part.place[-1] + 1))
            part.turns.append((role, text))
            part.n_bytes += size
        yield part


def _batch_parts(
    parts: Iterable[_ConversationPart],
) -> Iterator[list[_ConversationPart]]:
    batch, n_bytes = [], 0
    for part in parts:
        batch.append(part)
        n_bytes += part.n_bytes
        if n_bytes >= _BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
