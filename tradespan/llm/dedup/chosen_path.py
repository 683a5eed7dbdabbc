"""Near-duplicate text detection using the chosen-path similarity join of Christiani, Pagh and Sivertsen (2018).

Several independent trees each bucket the documents by MinHash tokens, with the path to a node determining the next
token. Large nodes are split recursively. Small nodes become leaves, whose members are compared pairwise by signature.
Texts with identical shingle sets are deduplicated before the trees are built.

Tokens are never reused, so missing a pair on one path is independent of missing it on another. Each tree starts from
its own slice of the signature, and large nodes compute new tokens from their members' full shingle sets.

Every edge is verified against the full shingle sets, in two passes that never materialize candidate pairs:

1. Each document is assigned to a candidate group (``family``) keyed by the lowest id with a similar signature. Each
   family is verified as a whole, which resolves almost all pairs and shuffles each set about once. Oversized families
   are verified in overlapping batches.
2. The leaves are scanned again for candidate pairs that are neither connected nor verified yet, and those are verified
   too. A large cluster of near duplicates is already a single component by then, so it adds no further cost.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from tradespan.llm.dedup.components import find_connected_components, min_reachable_ids
from tradespan.llm.dedup.shingles import (
    TOKEN_DTYPE,
    intersection_sizes,
    minhash_signatures,
    seeded_minhashes,
    shingle_sets,
)
from tradespan.llm.dedup.tiles import TILE_KEYS, split_tile_sides, replicate_to_tiles
from tradespan.llm.support.arrays import (
    get_byte_buffers,
    splitmix64,
    to_binary,
    to_struct,
)
from tradespan.llm.support.selection import filter_by_ids, deduplicate_by_key
from tradespan.llm.support.tasks import (
    Columns,
    map_groups,
    text_or_empty,
    with_text_fields,
)
from tradespan.operators.skew import Lookup, lookup_join
from tradespan.workspace import Scratch, materialize

# A tree starts with one path of three tokens. A large node splits into two paths of two tokens each, which keeps a
# similar pair's collision probability above a constant, regardless of tree depth.
_ROOT_TOKENS = 3
_BRANCHES = 2
_BRANCH_TOKENS = 2

# When sizing batches, this many shingles count as one additional document.
_SHINGLES_PER_WEIGHT = 2048


@dataclass(frozen=True)
class ChosenPathJoin:
    """Configuration and per-task operations for the chosen-path similarity join.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. A pair exactly at the threshold is found with probability at least ``recall``, at any tree
    depth. The probability is much higher for more similar pairs and for pairs in small nodes.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.9999
    n_tokens: int = 128
    leaf_size: int = 256

    def __post_init__(self) -> None:
        if not 75 <= self.min_percent < 100 or not 0 < self.recall < 1:
            raise ValueError(
                "the trees need a similarity from 75 to 99 percent and a recall between 0 and 1"
            )

    @cached_property
    def n_trees(self) -> int:
        """The number of trees needed for the target recall, based on the branching process's survival probability."""
        similarity = self.min_percent / 100
        survival_prob = 1.0
        for _ in range(64):
            survival_prob = (
                1 - (1 - similarity**_BRANCH_TOKENS * survival_prob) ** _BRANCHES
            )
        return math.ceil(
            math.log(0.9 * (1 - self.recall))
            / math.log(1 - similarity**_ROOT_TOKENS * survival_prob)
        )

    @cached_property
    def min_equal_tokens(self) -> int:
        """The number of matching tokens a candidate pair needs. This filter gets 10% of the false-negative budget."""
        n, p = self.n_tokens, self.min_percent / 100
        binomial_cdf = np.cumsum(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )
        return int(np.searchsorted(binomial_cdf, 0.1 * (1 - self.recall)))

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
        hashes, offsets = shingle_sets(texts, self.shingle_words)
        signature_length = max(self.n_tokens, self.n_trees * _ROOT_TOKENS)
        signatures = minhash_signatures(hashes, offsets, signature_length)
        return to_struct(
            n_shingles=np.diff(offsets),
            print=pa.array(
                map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1])),
                pa.binary(),
            ),
            signature=to_binary(
                signatures.ravel(), np.arange(len(offsets)) * signature_length
            ),
        )

    def full_sets(self, texts: pa.Array) -> pa.Array:
        return to_struct(shingles=to_binary(*shingle_sets(texts, self.shingle_words)))

    def lowest_partners(self, leaf: pa.RecordBatch) -> Columns | None:
        """For each leaf member with a candidate match, return the lowest id among itself and its candidates."""
        ids, all_rows = leaf["id"].to_numpy(), slice(None)
        pair_mask = self._close(leaf, all_rows, all_rows)
        has_candidate = pair_mask.sum(axis=1) > 1
        min_ids = np.where(pair_mask, ids, ids.max()).min(axis=1)
        return (
            {"id": ids[has_candidate], "family": min_ids[has_candidate]}
            if has_candidate.any()
            else None
        )

    def unsettled(self, tile: pa.RecordBatch) -> Columns | None:
        """Return the members of unresolved candidate pairs as one batch, with a batch id stable across trees."""
        left, right, _ = split_tile_sides(tile)
        components = tile["component"].to_numpy()
        verified_with = tile["verified_with"].to_numpy()
        pair_mask = (components[left, None] != components[right]) & (
            verified_with[left, None] != verified_with[right]
        )
        if not pair_mask.any():
            return None
        pair_mask &= self._close(tile, left, right)
        ids = tile["id"].to_numpy()[
            np.union1d(left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)])
        ]
        return {
            "id": ids,
            "batch": np.full(len(ids), splitmix64(~ids).sum()).view(np.int64),
        }

    def verify(self, batch: pa.RecordBatch) -> Columns:
        """Compare a batch's shingle sets by exact Jaccard similarity and link each id to its lowest reachable id."""
        data, offsets = get_byte_buffers(batch["shingles"])
        sizes = np.diff(offsets // 8)
        overlaps = intersection_sizes(data.view(np.uint64), offsets // 8)
        is_match = 100 * overlaps >= self.min_percent * (
            sizes[:, None] + sizes - overlaps
        )
        ids = batch["id"].to_numpy()
        roots = min_reachable_ids(ids, *np.nonzero(np.triu(is_match, 1)))
        return {"id": ids[roots != ids], "root": roots[roots != ids]}

    def _close(
        self,
        members: pa.RecordBatch,
        left: np.ndarray | slice,
        right: np.ndarray | slice,
    ) -> np.ndarray:
        tokens = (
            get_byte_buffers(members["signature"])[0]
            .view(TOKEN_DTYPE)
            .reshape(len(members), -1)[:, : self.n_tokens]
        )
        return (tokens[left, None] == tokens[right]).sum(
            axis=2, dtype=np.uint16
        ) >= self.min_equal_tokens


def near_duplicates(
    docs: DataFrame, join: ChosenPathJoin = ChosenPathJoin()
) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``) into connected components of near duplicates.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the component) and
    ``kept`` (whether the document has that id). Documents with no words, null text or a null id never match and are
    kept. Rows are deduplicated by id, keeping the text that sorts first. Other columns are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        return scratch.keep(
            _assign_duplicate_groups(
                deduplicate_by_key(
                    docs.select("doc_id", "text"), "doc_id", text_or_empty()
                ),
                join,
            )
        )


def drop_near_duplicates(
    docs: DataFrame, join: ChosenPathJoin = ChosenPathJoin()
) -> DataFrame:
    """Return one document per component, as selected by ``near_duplicates``, preserving all columns."""
    docs = deduplicate_by_key(docs, "doc_id", text_or_empty())
    with Scratch(docs.sparkSession) as scratch:
        duplicate_ids = scratch.keep(
            _assign_duplicate_groups(docs, join).filter("not kept").select("doc_id")
        )
    return filter_by_ids(docs, "doc_id", duplicate_ids, "left_anti")


def _assign_duplicate_groups(docs: DataFrame, join: ChosenPathJoin) -> DataFrame:
    texts = docs.select(col("doc_id").cast("bigint").alias("id"), "text")
    signatures = with_text_fields(
        texts, join.sign, "n_shingles bigint, print binary, signature binary"
    ).drop("text")
    is_valid = isnotnull("id") & (col("n_shingles") > 0)
    signatures = materialize(
        signatures.withColumn("print", when(is_valid, col("print")))
    )
    weight = 1 + first("n_shingles") / _SHINGLES_PER_WEIGHT
    distinct = materialize(
        signatures.filter(isnotnull("print"))
        .groupBy("print")
        .agg(
            F.min("id").alias("id"),
            first("signature").alias("signature"),
            floor(weight).alias("weight"),
        )
    )
    components = _find_components(
        texts, distinct, _build_leaves(texts, distinct, join), join
    )
    component_map = distinct.join(components, "id", "left").select(
        "print", coalesce("component", "id").alias("component")
    )
    clustered = lookup_join(
        signatures.drop("signature"),
        Lookup.at_most(distinct.count(), component_map),
        ["print"],
        "left",
    )
    component = coalesce("component", "id")
    return clustered.select(
        col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def _build_leaves(
    texts: DataFrame, distinct: DataFrame, join: ChosenPathJoin
) -> DataFrame:
    """Return ``node``, ``size`` and member ``id`` for all leaves with at least two members.

    A large node containing more than half of its parent's members is dense: they are so similar that splitting would
    only replicate it, so it also becomes a leaf. Other large nodes at least halve at each level, bounding the depth.
    """
    frontier = _assign_root_nodes(distinct, join)
    sets = None
    small_leaf_dfs, dense_leaf_dfs = [], []
    while True:
        node_sizes = frontier.groupBy("node", "parent_size").agg(
            count("*").alias("size")
        )
        is_dense = (2 * col("size") > col("parent_size")).alias("is_dense")
        large_nodes = Lookup.of(
            node_sizes.filter(col("size") > join.leaf_size).select(
                "node", "size", is_dense
            )
        )
        members = lookup_join(frontier, large_nodes, ["node"], "left")
        small_leaf_dfs.append(members.filter(isnull("size")).select("node", "id"))
        if large_nodes.is_empty():
            break
        large_node_members = materialize(
            members.filter(isnotnull("size")).drop("parent_size")
        )
        dense_leaf_dfs.append(
            large_node_members.filter("is_dense").select("node", "size", "id")
        )
        if large_nodes.rows.filter("not is_dense").isEmpty():
            break
        parents = large_node_members.filter("not is_dense")
        if sets is None:
            # Compute the shingle sets once, since deeper nodes only contain members of these parents.
            sets = _materialize_shingle_sets(
                texts, parents.select("id").distinct(), join
            )
        frontier = materialize(_split_nodes(parents, sets))
    leaves = (
        reduce(DataFrame.union, small_leaf_dfs)
        .groupBy("node")
        .agg(collect_list("id").alias("ids"))
    )
    leaf_members = leaves.filter(size("ids") > 1).select(
        "node", size("ids").alias("size"), explode("ids").alias("id")
    )
    return materialize(reduce(DataFrame.union, dense_leaf_dfs, leaf_members))


def _assign_root_nodes(distinct: DataFrame, join: ChosenPathJoin) -> DataFrame:
    """Assign each ``id`` a root ``node`` in every tree, using a disjoint slice of the signature per tree."""
    n_bytes = _ROOT_TOKENS * TOKEN_DTYPE.itemsize
    trees = distinct.withColumn("tree", explode(lit(list(range(join.n_trees)))))
    node = xxhash64("tree", substring("signature", col("tree") * n_bytes + 1, n_bytes))
    return trees.select(
        "id", node.alias("node"), lit(np.iinfo(np.int64).max).alias("parent_size")
    )


def _split_nodes(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign each ``node``'s members to child nodes. Each shingle set is shuffled once, even if it is in many nodes."""
    member_sets = (
        members.groupBy("id")
        .agg(collect_list(struct("node", "size")).alias("parents"))
        .join(sets, "id")
    )
    children = arrow_udf(_compute_child_nodes, "array<bigint>")(
        "shingles", "parents.node"
    )
    paths = member_sets.select(
        "id", "parents", posexplode_outer(children).alias("path", "node")
    )
    return paths.select(
        "id",
        "node",
        col("parents")[expr(f"path div {_BRANCHES}")]["size"].alias("parent_size"),
    )


def _compute_child_nodes(sets: pa.Array, nodes: pa.Array) -> pa.Array:
    """Compute each shingle set's child nodes in parent order. The path hash seeds a new permutation at each step."""
    data, offsets = get_byte_buffers(sets)
    child_nodes = []
    for start, end, parents in zip(offsets, offsets[1:], nodes):
        hashes = splitmix64(data[start:end].view(np.uint64))
        paths = splitmix64(
            parents.values.to_numpy()[:, None] * _BRANCHES + np.arange(_BRANCHES) + 1
        ).ravel()
        for _ in range(_BRANCH_TOKENS):
            paths = splitmix64(paths ^ seeded_minhashes(hashes, paths))
        child_nodes.append(paths.view(np.int64))
    return pa.array(child_nodes, pa.list_(pa.int64()))


def _materialize_shingle_sets(
    texts: DataFrame, ids: DataFrame, join: ChosenPathJoin
) -> DataFrame:
    sets = with_text_fields(
        filter_by_ids(texts, "id", ids), join.full_sets, "shingles binary"
    )
    return materialize(sets.drop("text"))


def _find_components(
    texts: DataFrame, distinct: DataFrame, leaves: DataFrame, join: ChosenPathJoin
) -> DataFrame:
    """Return the ``component`` of every ``id`` with at least one verified match."""
    n_chunks = ceil(col("size") / join.leaf_size)
    chunked = leaves.withColumn("chunk", pmod(xxhash64("node", "id"), n_chunks))
    # Replicate a dense leaf's lowest id to all of its chunks so that a large cluster maps to a single family.
    min_ids = (
        leaves.filter(col("size") > join.leaf_size)
        .groupBy("node", "size")
        .agg(F.min("id").alias("id"))
    )
    replicated_min_ids = min_ids.withColumn(
        "chunk", explode(sequence(lit(0), n_chunks - 1))
    )
    members = chunked.unionByName(replicated_min_ids).join(
        distinct.select("id", "signature"), "id"
    )
    assignments = map_groups(
        members, ["node", "chunk"], join.lowest_partners, "id bigint, family bigint"
    )
    # A chunk contains only some of a member's matches, so all members of a dense leaf remain candidates.
    assignments = assignments.union(
        leaves.filter(col("size") > join.leaf_size).select("id", "id")
    )
    families = assignments.groupBy("id").agg(F.min("family").alias("family"))
    candidates = materialize(families.join(distinct.drop("print"), "id"))
    sets = _materialize_shingle_sets(texts, candidates.select("id"), join)

    def verify_batches(batches: DataFrame) -> DataFrame:
        return materialize(
            map_groups(
                batches.join(sets, "id"),
                ["batch"],
                join.verify,
                "id bigint, root bigint",
            )
        )

    batches, verified = _family_batches(candidates, 2 * join.leaf_size)
    components = find_connected_components(verify_batches(batches))
    state = verified.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    members = materialize(leaves.select("node", "id").join(state, "id"))
    tiles = replicate_to_tiles(
        members, ["node"], 2 * join.leaf_size, col("weight"), col("component")
    )
    unresolved = materialize(
        map_groups(
            tiles, ["node", *TILE_KEYS], join.unsettled, "id bigint, batch bigint"
        ).distinct()
    )
    return (
        components
        if unresolved.isEmpty()
        else find_connected_components(
            components.toDF("id", "root").union(verify_batches(unresolved))
        )
    )


def _family_batches(suspects: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame]:
    """Return (``id``, ``batch``) assignments and the candidates, where equal ``verified_with`` implies a shared batch.

    Each family includes the document whose id is its key. If its total weight exceeds ``capacity``, it is split and
    each member is hashed into up to two batches, so that the overlap connects the batches.
    """
    batch_counts = suspects.groupBy("family").agg(
        ceil(2 * F.sum("weight") / capacity).alias("n_batches")
    )
    candidates = lookup_join(
        suspects, Lookup.of(batch_counts.filter("n_batches > 2")), ["family"], "left"
    )
    members = candidates.select(
        "family", "n_batches", explode(array("id", "family")).alias("id")
    ).distinct()
    batch_ids = (
        xxhash64("family", pmod(xxhash64("id", lit(seed)), "n_batches"))
        for seed in range(2)
    )
    batches = members.select(
        "id", explode(array_distinct(array(*batch_ids))).alias("batch")
    )
    verified_with = when(isnull("n_batches"), col("family")).otherwise(col("id"))
    return batches, candidates.select(
        "id", "signature", "weight", verified_with.alias("verified_with")
    )
