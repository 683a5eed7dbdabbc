import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    collect_by_id,
    expected_components,
    table,
    with_conflicting_columns,
)
from tradespan.llm import jobs
from tradespan.llm.dedup.embeddings import PigeonholeJoin, embedding_duplicates

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label string"


def brute_force_duplicates(records):
    valid_records = [
        (vec_id, np.array(vector) / math.hypot(*vector), label)
        for vec_id, vector, label in records
        if label is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    ]
    edges = [
        (src, dst)
        for src, u, src_label in valid_records
        for dst, v, dst_label in valid_records
        if src != dst and src_label == dst_label and len(u) == len(v) and u @ v >= 0.98
    ]
    components = expected_components([record[0] for record in records], edges)
    src_ids = [edge[0] for edge in edges]
    return {
        vec_id: (vec_id, src_ids.count(vec_id), root, root == vec_id)
        for vec_id, root in components.items()
    }


def collect_results(df):
    return {vec_id: tuple(row) for vec_id, row in collect_by_id(df, "vec_id").items()}


def generate_clustered_vectors(n_dims):
    """Generate random vectors, clusters around the cosine similarity threshold, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(n_dims)
    vectors = list(rng.normal(size=(200, n_dims)))
    for size, spread in [(6, 0.14)] * 40 + [(120, 0.14), (150, 0.02), (40, 0)]:
        centroid = rng.normal(size=n_dims)
        vectors += list(
            centroid / np.linalg.norm(centroid)
            + rng.normal(size=(size, n_dims)) * spread / math.sqrt(n_dims)
        )
    vec_ids = rng.permutation(len(vectors)).tolist()
    return [
        (vec_id - 50, vector.tolist(), "ab"[vec_id % 5 == 0])
        for vec_id, vector in zip(vec_ids, vectors)
    ]


@pytest.mark.parametrize(
    "n_dims, join",
    [
        (64, PigeonholeJoin()),
        (64, PigeonholeJoin(tile_rows=64)),
        (10, PigeonholeJoin(block_size=3, tile_rows=8)),
    ],
)
def test_duplicates_match_brute_force_across_block_and_tile_sizes(spark, n_dims, join):
    records = generate_clustered_vectors(n_dims)
    assert collect_results(
        embedding_duplicates(table(spark, records, VECTORS_SCHEMA), join)
    ) == brute_force_duplicates(records)


def test_handles_edge_case_rows(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    vectors = [
        *invalid_vectors,
        *invalid_vectors,
        [1.0, 0.0],
        [1e300, 1e298],
        [1e-300, 0.0],
        [-1.0, 0.0],
        [1.0, 0.0, 0.0],
        [2.0],
    ]
    records = [(vec_id, vector, "a") for vec_id, vector in enumerate(vectors)] + [
        (k, [1.0, 0.0], None) for k in (90, 91)
    ]
    input_df = table(
        spark,
        [*records, records[14], (14, [5.0, 5.0], "b"), (None, [1.0, 0.0], "a")],
        VECTORS_SCHEMA,
    )
    actual = collect_results(
        embedding_duplicates(
            with_conflicting_columns(input_df, "id", "kept", "n_links", "print")
        )
    )
    assert actual == brute_force_duplicates(records) | {None: (None, 0, None, True)}
    assert actual[16] == (16, 2, 14, False)


def test_empty_table(spark):
    assert embedding_duplicates(table(spark, [], VECTORS_SCHEMA)).collect() == []


def test_job_matches_brute_force(spark, sample_source):
    columns = pq.read_table(
        f"{sample_source}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
    ).to_pydict()
    assert collect_results(
        jobs.near_duplicate_embeddings(spark, sample_source)
    ) == brute_force_duplicates(list(zip(*columns.values())))
