import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    junk,
    generate_prose,
    with_conflicting_columns,
)
from tradespan.llm import jobs
from tradespan.llm.filters.line_rules import (
    METRIC_COLUMNS,
    BoilerplateThresholds,
    with_text_metrics,
    remove_frequent_lines,
)

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def expected_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def expected_line_removals(docs):
    """Return each document's removed line count and whether too little text remains, using the default thresholds."""
    lines = {
        doc["doc_id"]: [
            " ".join(WORD_PATTERN.findall(line))
            for line in re.sub("[0-9]+", "0", doc["text"].lower()).split("\n")
        ]
        for doc in docs
    }
    doc_ids_by_line = defaultdict(set)
    for doc in docs:
        for line in filter(None, lines[doc["doc_id"]]):
            doc_ids_by_line[doc["source"], line].add(doc["doc_id"])
    removals = {}
    for doc in docs:
        removed = [
            line
            for line in lines[doc["doc_id"]]
            if len(doc_ids_by_line[doc["source"], line]) > 5
        ]
        n_chars = sum(map(len, lines[doc["doc_id"]]))
        removals[doc["doc_id"]] = len(removed), bool(removed) and n_chars - sum(
            map(len, removed)
        ) < max(40, n_chars / 4)
    return removals


def test_text_metrics_handle_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(junk, range(4)),
        "a b c d e",
        "a b c d e",
        "a " * 6,
        generate_prose(1, 30_000) + generate_prose(1, 4_000),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [None, 1, 1, *range(2, len(texts) - 1)]),
        *METRIC_COLUMNS,
        "base_failed",
    )
    actual = (
        with_text_metrics(docs).select("text", *METRIC_COLUMNS, "base_failed").collect()
    )
    assert len(actual) == len(texts)
    assert [tuple(row)[1:] for row in actual] == [
        expected_metrics(row.text) for row in actual
    ]


def test_boilerplate_is_detected_per_host(spark, either_join):
    bodies = {doc_id: generate_prose(doc_id, 30) for doc_id in range(10)}
    records = [
        (doc_id, None, f"  Page {doc_id * 7} OF\t12 \n\n{bodies[doc_id]}\npage 1 of 2")
        for doc_id in range(3)
    ]
    records += [(None, None, "Page 3 of 4\nshort"), (4, None, None), (4, None, "")]
    # The line appears in three rows for this host, but only two distinct documents.
    records += [
        (doc_id, "other", f"Page 1 of 2\n{bodies[doc_id]}") for doc_id in (5, 6, 6)
    ]
    ids, sources, texts = zip(*records)
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, ids, sources),
        "row",
        "host",
        "gone",
        "depleted",
        "clean_text",
    )
    result_df = remove_frequent_lines(docs, BoilerplateThresholds(max_documents=2))
    assert result_df.columns == [*docs.columns, "n_removed_lines"]
    actual = result_df.select(
        "doc_id", "clean_text", "n_removed_lines", "depleted"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        [(doc_id, f"\n{bodies[doc_id]}", 2, False) for doc_id in range(3)]
        + [(None, "short", 1, True)]
        + [(doc_id, text, 0, False) for doc_id, _, text in records[4:]]
    )


def test_large_host_keeps_lines_below_max_share(spark):
    docs = create_documents_df(
        spark,
        [
            ("rare\n" if doc_id < 8 else "") + f"common\n{generate_prose(doc_id, 20)}"
            for doc_id in range(100)
        ],
    )
    actual = remove_frequent_lines(docs, BoilerplateThresholds(max_share=0.1)).collect()
    assert {row.n_removed_lines for row in actual} == {1}
    assert sum(row.clean_text.startswith("rare") for row in actual) == 8


def test_job_applies_same_line_threshold_to_large_and_small_hosts(spark, tmp_path):
    # Synthetic texts: each shared line appears in 5 to 10 documents, once alone and otherwise followed by other prose.
    texts = [
        f"{generate_prose(n, 20)}\n{generate_prose(100 * n + i, 30 * bool(i))}"
        for n in range(5, 11)
        for i in range(n)
    ]
    filler_texts = [generate_prose(seed, 12) for seed in range(2_000, 14_000)]
    sources = ["small"] * len(texts) + ["large"] * (len(texts) + len(filler_texts))
    docs = create_documents_df(spark, [*texts, *texts, *filler_texts], sources=sources)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows_by_id = collect_by_id(jobs.quality_rule_verdicts(spark, str(tmp_path)))
    actual = {
        doc_id: (row.n_removed_lines, not row.kept)
        for doc_id, row in rows_by_id.items()
    }
    small_results, large_results = (
        [actual[first_id + offset] for offset in range(len(texts))]
        for first_id in (0, len(texts))
    )
    assert Counter(large_results) == {(0, False): 5, (1, False): 35, (1, True): 5}
    assert large_results == small_results and actual == expected_line_removals(
        docs.collect()
    )


def test_empty_table(spark):
    assert (
        remove_frequent_lines(
            with_text_metrics(create_documents_df(spark, []))
        ).collect()
        == []
    )


def test_job_matches_brute_force(spark, sample_source):
    docs = pq.read_table(f"{sample_source}/documents.parquet").to_pylist()
    actual = collect_by_id(jobs.quality_rule_verdicts(spark, sample_source))
    removals = expected_line_removals(docs)
    assert len(actual) == len(docs)
    for doc in docs:
        metrics, (n_removed, depleted) = (
            expected_metrics(doc["text"]),
            removals[doc["doc_id"]],
        )
        assert tuple(actual[doc["doc_id"]]) == (
            doc["doc_id"],
            *metrics,
            not (metrics[-1] or depleted),
            n_removed,
        )
