"""Tests for StoredTable and the dimension publishing built on it."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from tests.support import (
    OPEN_END_DATE,
    Stopped,
    to_multiset,
    day,
    create_df,
    make_timestamp,
    rows,
    stop_before_commit,
)
from tradespan.plans.dimension.catalog import shop_status_sql_catalog
from tradespan.plans.dimension.publishing import (
    InvalidDimensionError,
    export_csv,
    import_csv,
    publish_dimension,
)
from tradespan.sources.stored import StoredTable

VALID_PERIODS = [
    (10, "open", day(0), OPEN_END_DATE),
    (9, "closed", day(5), OPEN_END_DATE),
    (9, "open", day(0), day(4)),
]


@pytest.fixture
def pairs(spark):
    return lambda *records: create_df(spark, records, "key int, value int")


@pytest.fixture
def table(spark, tmp_path, pairs):
    stored_table = StoredTable(spark, str(tmp_path / "table"), layout="key div 10")
    stored_table.replace(pairs((1, 1), (2, 2), (11, 11), (21, 21)), step=1)
    return stored_table


def periods(spark, records):
    return create_df(
        spark, records, "shop_id bigint, status string, valid_from date, valid_to date"
    )


def test_upsert_rewrites_only_affected_partitions(table, pairs):
    table.upsert(pairs((2, 0), (35, 0)), ["key"])
    removed_df, added_df = table.changes_since(1)
    assert rows(table.read()) == to_multiset(
        [(1, 1), (2, 0), (11, 11), (21, 21), (35, 0)]
    )
    assert (rows(removed_df), rows(added_df)) == (
        to_multiset([(2, 2)]),
        to_multiset([(2, 0), (35, 0)]),
    )
    assert [
        Path(folder).name for folder in set(table.folders(1)) - set(table.folders())
    ] == ["part=0"]


def test_swap_rewrites_only_partitions_with_deleted_rows(table, pairs):
    table.swap(pairs((1, 1), (11, 11)), pairs((1, 1), (11, None), (22, 22)))
    assert rows(table.read()) == to_multiset(
        [(1, 1), (2, 2), (11, None), (21, 21), (22, 22)]
    )
    assert [
        Path(folder).name for folder in set(table.folders(1)) - set(table.folders())
    ] == ["part=1"]
    table.swap(pairs((11, None)), pairs())
    assert rows(table.read()) == to_multiset([(1, 1), (2, 2), (21, 21), (22, 22)])


def test_repeated_appends_keep_folder_count_bounded(spark, tmp_path, pairs):
    for version in range(1, 71):
        table = StoredTable(spark, str(tmp_path))
        table.append(pairs((version, 0)))
        assert table.version == version and len(table.folders()) <= 14
    assert rows(table.read()) == to_multiset((key, 0) for key in range(1, 71))


def test_merge_can_empty_partition_and_table(table, pairs):
    table.merge(
        pairs((11, None)), ["key"], lambda _existing_df, batch_df: batch_df.limit(0)
    )
    assert rows(table.read()) == to_multiset([(1, 1), (2, 2), (21, 21)])
    table.merge(table.read(), ["key"], lambda _existing_df, batch_df: batch_df.limit(0))
    assert table.read().collect() == []


def test_read_has_snapshot_isolation(table, pairs):
    snapshot_df = table.read()
    table.replace(pairs((5, 5)))
    assert snapshot_df.count() == table.read(1).count() == 4


def test_failure_before_commit_leaves_rows_and_progress_unchanged(
    spark, tmp_path, table, pairs
):
    with stop_before_commit("table", 2), pytest.raises(Stopped):
        table.append(pairs((3, 3)), step=2)
    reopened = StoredTable(spark, str(tmp_path / "table"))
    assert (reopened.read().count(), reopened.progress) == (4, {"step": 1})
    reopened.upsert(pairs((3, 3)), ["key"], step=2)
    assert (reopened.read().count(), reopened.progress, len(reopened.folders())) == (
        5,
        {"step": 2},
        3,
    )


def test_rejects_commit_from_stale_writer(spark, tmp_path, table, pairs):
    StoredTable(spark, str(tmp_path / "table")).append(pairs((3, 3)))
    with pytest.raises(FileExistsError):
        table.append(pairs((4, 4)))


def test_append_rejects_schema_mismatch(table, pairs):
    with pytest.raises(ValueError, match="has the columns"):
        table.append(pairs((3, 3)).withColumn("value", lit("three")))


def test_upsert_rejects_key_type_mismatch(table, pairs):
    with pytest.raises(ValueError, match="smallint"):
        table.upsert(
            pairs((1, 0)).withColumn("key", col("key").cast("smallint")), ["key"]
        )


def test_unused_folders_excludes_retained_versions(table, pairs):
    table.upsert(pairs((1, 0)), ["key"])
    table.upsert(pairs((1, 5)), ["key"])
    assert table.unused_folders(keep_versions=2) == []
    assert [
        Path(folder).name[:8] for folder in table.unused_folders(keep_versions=1)
    ] == ["00000002"]


def test_read_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_replace_preserves_unrelated_files(spark, tmp_path, pairs):
    (tmp_path / "notes.txt").write_text("keep")
    StoredTable(spark, str(tmp_path)).replace(pairs((1, 1)))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_publish_is_idempotent_and_updates_view(spark, tmp_path):
    initial_rows = rows(
        publish_dimension(
            periods(spark, VALID_PERIODS), str(tmp_path), view="default.shop_periods"
        )
    )
    assert (
        rows(publish_dimension(periods(spark, VALID_PERIODS), str(tmp_path)))
        == initial_rows
        == rows(spark.table("shop_periods"))
    )
    publish_dimension(
        periods(spark, VALID_PERIODS[:1]), str(tmp_path), view="default.shop_periods"
    )
    assert spark.table("shop_periods").collect() == [
        (*VALID_PERIODS[0], 1, True, "10/2021-01-01")
    ]


@pytest.mark.parametrize(
    "faulty",
    [
        pytest.param(
            [(1, "open", day(0), day(3)), (1, "closed", day(5), OPEN_END_DATE)],
            id="hole",
        ),
        pytest.param(
            [(1, "open", day(0), day(5)), (1, "closed", day(5), OPEN_END_DATE)],
            id="overlap",
        ),
        pytest.param([(1, "open", day(0), day(4))], id="no current period"),
        pytest.param(
            [(1, "open", day(0), OPEN_END_DATE)] * 2, id="two current periods"
        ),
        pytest.param([(1, "open", day(0), None)], id="no end"),
    ],
)
def test_invalid_dimension_is_not_published(spark, tmp_path, faulty):
    published_rows = rows(
        publish_dimension(periods(spark, VALID_PERIODS), str(tmp_path))
    )
    with pytest.raises(InvalidDimensionError, match="1/2021-01-01"):
        publish_dimension(periods(spark, VALID_PERIODS + faulty), str(tmp_path))
    assert (
        rows(StoredTable(spark, str(tmp_path)).read())
        == rows(spark.table("shop_periods"))
        == published_rows
    )


def test_catalog_records_data_location_and_views_reflect_latest_publish(
    spark, source_of
):
    shop_status_sql_catalog(
        spark,
        source_of(
            shop_activity=[
                (1, day(offset), 1, make_timestamp(99)) for offset in (0, 100)
            ]
        ),
    )
    assert spark.sql("SELECT n_shops FROM shops_ever_closed").collect() == [(1,)]
    assert spark.sql("SELECT count(*) FROM shops_open_by_quarter").collect() == [(7,)]
    publish_dimension(periods(spark, VALID_PERIODS[:1]))
    assert spark.sql("SELECT * FROM shop_dimension").collect() == VALID_PERIODS[:1]
    assert spark.sql("SELECT n_shops FROM shops_ever_closed").collect() == [(0,)]
    assert spark.sql("SELECT count(*) FROM shops_open_by_quarter").collect() == [(8,)]
    folder = spark.catalog.getTable("shop_periods").description.removeprefix(
        "Parquet files in "
    )
    assert (
        folder.startswith(spark.conf.get("spark.sql.warehouse.dir"))
        and spark.read.parquet(folder).count() == 1
    )


def test_export_is_sorted_across_files_and_overwrites_previous_export(
    spark, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    export_csv(periods(spark, [(1, "open", day(0), OPEN_END_DATE)]), str(tmp_path))
    export_csv(periods(spark, VALID_PERIODS), str(tmp_path))
    with pytest.raises(PySparkException, match="no more"):
        export_csv(
            periods(spark, VALID_PERIODS).withColumn(
                "status", raise_error("no more").cast("string")
            ),
            str(tmp_path),
        )
    folder = tmp_path / "current"
    assert spark.read.csv(str(folder), header=True).count() == len(VALID_PERIODS)
    files = [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted(folder.glob("*.csv"))
    ]
    assert len(files) > 1
    assert all(
        lines[0] == ["shop_id", "status", "valid_from", "valid_to"] for lines in files
    )
    assert [line for lines in files for line in lines[1:]] == [
        ["9", "open", "2021-01-01", "2021-01-05"],
        ["9", "closed", "2021-01-06", "9999-12-31"],
        ["10", "open", "2021-01-01", "9999-12-31"],
    ]
    assert rows(import_csv(spark, str(folder))) == to_multiset(VALID_PERIODS)


def test_import_csv_accepts_quoted_header(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        '"shop_id","status","valid_from","valid_to"\n10,open,2021-01-01,9999-12-31\n'
    )
    assert import_csv(spark, str(tmp_path)).collect() == VALID_PERIODS[:1]
