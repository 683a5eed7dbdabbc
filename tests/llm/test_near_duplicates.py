import random
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, collect_list, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    expected_components,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tradespan.llm import jobs
from tradespan.llm.dedup import chosen_path
from tradespan.llm.dedup import components as components_module
from tradespan.llm.dedup.chosen_path import (
    ChosenPathJoin,
    drop_near_duplicates,
    near_duplicates,
)
from tradespan.llm.dedup.shingles import minhash_signatures, shingle_sets
from tradespan.llm.dedup.tiles import replicate_to_tiles
from tradespan.llm.support import selection

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def build_shingles(text, shingle_size):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_duplicates(texts, shingle_size):
    """Return the expected row for each document ID by comparing all pairs."""
    shingles = {
        doc_id: build_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a in shingles
        for b in shingles
        if a < b
    )
    component_ids = expected_components(
        shingles,
        [
            (a, b)
            for a, b, n in overlaps
            if n and 100 * n >= 80 * (len(shingles[a]) + len(shingles[b]) - n)
        ],
    )
    return {
        doc_id: (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    }


def collect_results(df):
    return {doc_id: tuple(row) for doc_id, row in collect_by_id(df).items()}


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def test_minhash_match_rate_approximates_jaccard_similarity():
    word_lists = [generate_prose(seed, 104).split() for seed in range(200)]
    texts = pa.array(
        " ".join(words[:length]) for words in word_lists for length in (104, 84)
    )
    signatures = minhash_signatures(*shingle_sets(texts, 5), 128)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() == pytest.approx(np.sqrt(0.8 * 0.2 / 128), rel=0.2)


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathJoin(recall=0.9).n_trees
        < ChosenPathJoin().n_trees
        < ChosenPathJoin(min_percent=75).n_trees
    )
    with pytest.raises(ValueError):
        ChosenPathJoin(min_percent=50)


def test_finds_pairs_despite_signature_mismatch(spark):
    # Synthetic pairs exactly at the threshold, all sharing a passage. With one-token signatures, 20% of pairs mismatch.
    word_lists = [
        f"{generate_prose(0, 40)} {generate_prose(seed, 64)}".split()
        for seed in range(1, 101)
    ]
    texts = [" ".join(words[:length]) for words in word_lists for length in (104, 84)]
    result_df = near_duplicates(
        create_documents_df(spark, texts), ChosenPathJoin(n_tokens=1, leaf_size=32)
    )
    assert collect_results(result_df) == brute_force_duplicates(
        dict(enumerate(texts)), 5
    )


def test_pair_collisions_are_independent_across_paths():
    word_lists = [generate_prose(seed, 104).split() for seed in range(200)]
    texts = pa.array(
        " ".join(words[:length]) for words in word_lists for length in (104, 84)
    )
    shingles = ChosenPathJoin().full_sets(texts).field("shingles")
    child_nodes = np.array(
        chosen_path._compute_child_nodes(
            shingles, pa.array([list(range(200))] * len(texts))
        ).to_pylist()
    )
    collision_rates = (child_nodes[::2] == child_nodes[1::2]).mean(axis=1)
    assert collision_rates.mean() == pytest.approx(0.64, abs=0.01)
    assert collision_rates.std() == pytest.approx(np.sqrt(0.64 * 0.36 / 400), rel=0.2)


def test_handles_threshold_pairs_transitive_chains_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "ONE\ttwo",
        "one two three",
        "É b",
        "é b",
    ]
    texts += [
        generate_prose(0, 60_000),
        apply_random_edits(generate_prose(0, 60_000), 50, 0),
        generate_prose(0, 30_000),
    ]
    for seed in range(1, 121):
        words = generate_prose(seed, 104).split()
        # The shorter text contains 80 (at the threshold) or 79 (just below) of the longer text's 100 shingles.
        texts += [" ".join(words), " ".join(words[: 84 - seed % 2])]
    chain_words = generate_prose(500, 700).split()
    texts += [
        " ".join(chain_words[start : start + 104])
        for start in random.Random(1).sample(range(0, 600, 10), 60)
    ]
    ids = [index - 20 if index % 3 else 2**62 + index for index in range(len(texts))]
    assert collect_results(
        near_duplicates(create_documents_df(spark, texts, ids))
    ) == brute_force_duplicates(dict(zip(ids, texts)), 5)


def test_large_clusters_match_brute_force_with_broadcast_disabled(
    spark, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", 0)
    texts = [generate_prose(1, 80)] * 100 + [
        apply_random_edits(generate_prose(2, 200), 1, seed) for seed in range(150)
    ]
    # Add edited copies near the threshold, most of which do not match, and texts that only share a long passage.
    texts += [
        apply_random_edits(generate_prose(3, 200), 2 + seed % 3, seed)
        for seed in range(150)
    ]
    texts += [
        f"{generate_prose(4, 70)} {generate_prose(seed, 50)}" for seed in range(10, 110)
    ]
    random.Random(2).shuffle(texts)
    result_df = near_duplicates(
        create_documents_df(spark, texts), ChosenPathJoin(leaf_size=8)
    )
    assert collect_results(result_df) == brute_force_duplicates(
        dict(enumerate(texts)), 5
    )


def test_near_duplicates_spanning_many_leaves_share_one_family(spark, monkeypatch):
    family_ids = set()
    original_family_batches = chosen_path._family_batches

    def spy_family_batches(candidates_df, capacity):
        family_ids.update(
            row.family for row in candidates_df.select("family").collect()
        )
        return original_family_batches(candidates_df, capacity)

    monkeypatch.setattr(chosen_path, "_family_batches", spy_family_batches)
    texts = [apply_random_edits(generate_prose(2, 300), 1, seed) for seed in range(800)]
    actual = near_duplicates(
        create_documents_df(spark, texts), ChosenPathJoin(leaf_size=8)
    ).collect()
    assert family_ids == {0} and [row.component_id for row in actual] == [0] * 800


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_schema(spark):
    texts = [
        generate_prose(1, 90),
        apply_random_edits(generate_prose(1, 90), 1, 1),
        "a",
        "a",
        "c",
        "b",
        "a",
        None,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [5, 4, 1, 1, 2, 2, None, 3]),
        "id",
        "kept",
        "print",
        "wanted",
        "count",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(deduplicated_df).items()
    } == {4: texts[1], 1: "a", 2: "b", None: "a", 3: None}


def test_empty_table(spark):
    assert near_duplicates(create_documents_df(spark, [])).collect() == []


def test_tiles_are_bounded_and_skip_pairs_within_dominant_group(spark):
    members_df = table(
        spark,
        [(0, doc_id, min(doc_id, 30)) for doc_id in range(1_000)],
        "node bigint, id bigint, kind bigint",
    )
    tiles = replicate_to_tiles(members_df, ["node"], 50, lit(1), col("kind")).groupBy(
        "tile_row", "tile_column"
    )
    ids_per_tile = [
        set(row.ids) for row in tiles.agg(collect_list("id").alias("ids")).collect()
    ]
    assert max(map(len, ids_per_tile)) < 150 and sum(map(len, ids_per_tile)) < 2_000
    assert all(
        len(set().union(*(ids for ids in ids_per_tile if outlier_id in ids))) == 1_000
        for outlier_id in range(30)
    )


def test_connected_components_merge_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components_module, "_LINKS_PER_TASK", 100)
    rng = random.Random(3)
    edges = [tuple(rng.sample(range(500), 2)) for _ in range(300)]
    components_df = components_module.find_connected_components(
        table(spark, edges, "id bigint, root bigint")
    )
    assert dict(components_df.collect()) == expected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )


def test_job_matches_brute_force(spark, sample_source):
    docs = pq.read_table(f"{sample_source}/documents.parquet").to_pydict()
    expected = brute_force_duplicates(dict(zip(docs["doc_id"], docs["text"])), 4)
    assert (
        collect_results(jobs.near_duplicate_documents(spark, sample_source)) == expected
    )
