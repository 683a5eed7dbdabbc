"""Corpus pipeline tests. The toxic texts are synthetic test data."""

from pathlib import Path

import pyarrow as pa

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    junk,
    generate_prose,
    table,
    with_conflicting_columns,
    insert_words,
)
from tradespan.llm.tokens.byte_bpe import BytePairCodec
from tradespan.workspace import materialize, get_shared_folder

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = {doc_id: generate_prose(doc_id, 150) for doc_id in range(120)} | {
        120: generate_prose(120, 20_000)
    }
    toxic = {
        doc_id: insert_words(
            generate_prose(doc_id, 150), ["idiot", "pathetic", "loser"], doc_id
        )
        for doc_id in range(200, 215)
    }
    low_quality = {doc_id: junk(doc_id) for doc_id in range(300, 320)} | {
        320: None,
        321: "",
    }
    duplicates = {
        400 + doc_id: clean[doc_id] + " postscript" * (doc_id % 2)
        for doc_id in range(10)
    }
    texts = clean | toxic | low_quality | duplicates
    table(
        spark, [(doc_id, 1, int(doc_id in toxic)) for doc_id in texts], LABELS_SCHEMA
    ).write.parquet(f"{tmp_path}/labels.parquet")
    ids = [*texts, 7]
    docs_df = create_documents_df(
        spark,
        [texts[doc_id] for doc_id in ids],
        ids,
        [(None, "web", "web")[doc_id % 3] for doc_id in ids],
    )
    docs_df = with_conflicting_columns(
        docs_df, "score", "kept", "topic", "original", "ids"
    )
    expected_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == expected_dtypes
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.filter("kept = 'clash'").collect())
        )
    assert ids_by_stage[:3] == [
        sorted([*clean, *low_quality, *duplicates, 7]),
        sorted([*clean, *duplicates, 7]),
        sorted(clean),
    ]
    assert set(ids_by_stage[3]) < set(clean) and len(ids_by_stage[3]) > 30

    encoded = collect_by_id(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    )
    assert sorted(encoded) == ids_by_stage[3] and all(
        row.round_trip for row in encoded.values()
    )
    decoded = BytePairCodec.from_file().decode(
        pa.array([row.ids for row in encoded.values()])
    )
    assert decoded.to_pylist() == [clean[doc_id].encode() for doc_id in encoded]


def test_empty_corpus_returns_no_rows_and_cleans_up_intermediate_tables(
    spark, tmp_path
):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(set(Path(get_shared_folder(spark)).iterdir()) - paths_before) == 1
