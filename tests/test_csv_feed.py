"""Tests for loading CSV files from disk. The corrupt lines are synthetic test data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    OPEN_END_DATE,
    Stopped,
    to_multiset,
    day,
    create_df,
    rows,
    list_scratch_tables,
    stop_before_commit,
)
from tradespan.plans.loading import csv_loads, full_run
from tradespan.sources import csv_archive, csv_feed
from tradespan.sources.inputs import read_table
from tradespan.sources.stored import StoredTable, read_stored

HEADER = "SHOP_ID,DATE,N_TRANS"


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    (input_dir / "good.csv").write_bytes(
        f'\N{BYTE ORDER MARK}{HEADER}\r\n1,2021-01-01,5\r\n"001","2021-01-31",x'.encode()
    )
    (input_dir / "bad.csv").write_text(f"{HEADER}\n2,2021-04-01,5\n\n2,2021-02-30,5\n")
    return input_dir


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def load(spark, loader, input_path, output):
    with csv_feed.parsed_files(
        csv_feed.read_files(spark, str(input_path))
    ) as parsed_df:
        return to_multiset(
            (Path(file_name).name, *rest)
            for file_name, *rest in loader(parsed_df, output).collect()
        )


def content(parsed_df, *lineage_columns):
    return rows(
        parsed_df.filter(~csv_feed.is_header()).select(
            *lineage_columns, "shop_id", "trans_date", "n_trans", "reason"
        )
    )


def test_rejection_reason_is_first_failed_validation(spark):
    expected_by_line = {
        ' " 007 " , "2020-02-29", -3 ': (7, day("2020-02-29"), -3),
        "999999999999999999,2021-01-01,1234567890": (999999999999999999, day(0), None),
        "": "field_count",
        "x,y,1,2": "field_count",
        "x,y,1": "shop_id",
        "\N{FULLWIDTH DIGIT ONE},2021-01-01,1": "shop_id",
        "1\n,2021-01-01,1": "shop_id",
        "1,2021-02-29,1": "date",
        "1,2021-1-1,1": "date",
    }
    parsed_df = csv_feed.parse_archive(
        create_df(
            spark, list(enumerate(expected_by_line, 2)), "line_no int, raw_line string"
        )
    )
    actual = [
        row.reason or (row.shop_id, row.trans_date, row.n_trans)
        for row in parsed_df.orderBy("line_no").collect()
    ]
    assert actual == list(expected_by_line.values())


def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, setting, either_join
):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{line_no},2021-01-01,1\n" for line_no in range(1, 400))
        )
    raw_df = csv_feed.read_files(spark, str(tmp_path))
    assert raw_df.select("split_start").distinct().count() > 5
    with csv_feed.parsed_files(raw_df) as parsed_df:
        actual = rows(
            csv_feed.select_valid_rows(parsed_df).select("line_no", "shop_id")
        )
    assert actual == to_multiset([(n, n) for n in range(2, 400)] * 2)


def test_line_numbers_are_preserved_after_executor_loss(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "a.csv").write_text(
        "".join(f"{line_no},2021-01-01,1\n" for line_no in range(1, 400))
    )
    with csv_feed.parsed_files(csv_feed.read_files(spark, str(tmp_path))) as parsed_df:
        # Simulate executor loss: drop the cached data and make any rescan use different splits.
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        setting("spark.sql.files.maxPartitionBytes", "1700")
        actual = rows(
            csv_feed.select_valid_rows(parsed_df).select("line_no", "shop_id")
        )
    assert actual == to_multiset((n, n) for n in range(2, 400))


def test_each_header_sets_column_mapping_for_all_splits_of_its_file(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "500")
    line_by_header = {
        "N_TRANS,DATE,SHOP_ID": "40,2021-01-01,1",
        '\N{BYTE ORDER MARK}"date", Shop_Id ,till,n_trans': "2021-01-01,2,front,41",
        "DATE,SHOP_ID": "2021-01-01,3",
        "OLD_SHOP_ID,N_TRANS,DATE": "4,2021-01-01,42",
        "SHOP_ID,DATE,N_TRANS,": "5,2021-01-01,43",
    }
    for index, (header, line) in enumerate(line_by_header.items()):
        (tmp_path / f"{index}.csv").write_bytes(
            "\n".join([header, *[line] * 100]).encode()
        )
    with csv_feed.parsed_files(csv_feed.read_files(spark, str(tmp_path))) as parsed_df:
        actual = rows(
            csv_feed.select_valid_rows(parsed_df).drop("file_name", "line_no")
        )
    assert actual == to_multiset(
        [
            (shop_id, day(0), n_trans)
            for shop_id, n_trans in enumerate([40, 41, None, 42, 43], 1)
        ]
        * 100
    )


def test_files_restored_in_parts_match_parsed_archive(spark, awkward_source, tmp_path):
    lines_df = read_table(spark, awkward_source, "activity_csv_lines")
    csv_archive.restore_files(lines_df, str(tmp_path), lines_per_part=40)
    with csv_feed.parsed_files(
        csv_feed.read_files(spark, str(tmp_path))
    ) as restored_df:
        assert content(restored_df, "line_no") == content(
            csv_feed.parse_archive(lines_df), "line_no"
        )
        assert (
            restored_df.select("file_name").distinct().count()
            == lines_df.select("file_name").distinct().count()
        )


def test_bundled_files_contain_all_archived_lines(
    spark, awkward_source, output, setting
):
    setting("spark.sql.files.maxRecordsPerFile", "50")
    lines_df = read_table(spark, awkward_source, "activity_csv_lines")
    csv_archive.bundle_files(lines_df.repartition(3, "line_id"), output)
    archived_df = csv_feed.parse_archive(lines_df)
    with csv_feed.parsed_files(csv_feed.read_files(spark, output)) as bundled_df:
        assert (
            bundled_df.filter(csv_feed.is_header()).select("raw_line").collect()
            == [(HEADER,)] * 3
        )
        assert content(bundled_df) == content(archived_df)


def test_incremental_load_adds_only_new_files(spark, inbox, output):
    initial_rows = [
        ("good.csv", 2, 1, day(0), 5),
        ("good.csv", 3, 1, day(30), None),
        ("bad.csv", 2, 2, day(90), 5),
    ]
    assert load(spark, csv_loads.load_leniently, inbox, output) == to_multiset(
        initial_rows
    )
    (inbox / "new.csv").write_text(f"{HEADER}\n1,2021-01-01,5\n")
    assert load(spark, csv_loads.load_leniently, inbox, output) == to_multiset(
        [*initial_rows, ("new.csv", 2, 1, day(0), 5)]
    )


@pytest.mark.parametrize(
    "loader", [csv_loads.load_leniently, csv_loads.quarantine, csv_loads.load_strictly]
)
def test_reloading_modified_files_matches_fresh_load(
    spark, inbox, output, tmp_path, loader
):
    valid_csv = f"{HEADER}\n3,2021-01-01,5\n"
    for name in ("grows.csv", "breaks.csv", "emptied.csv", "recounted.csv"):
        (inbox / name).write_text(valid_csv)
    load(spark, loader, inbox, output)
    (inbox / "grows.csv").write_text(f"{valid_csv}3,2021-01-02,5\n")
    (inbox / "breaks.csv").write_text(f"{valid_csv}x,2021-01-02,5\n")
    (inbox / "emptied.csv").write_text(HEADER)
    (inbox / "recounted.csv").write_text(valid_csv.replace(",5", ",6"))
    (inbox / "bad.csv").write_text(f"{HEADER}\n2,2021-04-01,5\n2,2021-02-28,5\n")
    assert load(spark, loader, inbox, output) == load(
        spark, loader, inbox, str(tmp_path / "fresh")
    )


def test_reload_is_noop_for_unchanged_or_omitted_files(spark, inbox, output):
    initial_rows = load(spark, csv_loads.load_leniently, inbox, output)
    assert (
        load(spark, csv_loads.load_leniently, inbox / "good.csv", output)
        == initial_rows
    )
    assert StoredTable(spark, f"{output}/activity").version == 1


def test_quarantine_is_idempotent(spark, inbox, output):
    rejected_rows = to_multiset(
        [("bad.csv", 3, "", "field_count"), ("bad.csv", 4, "2,2021-02-30,5", "date")]
    )
    assert [load(spark, csv_loads.quarantine, inbox, output) for _ in range(2)] == [
        rejected_rows,
        rejected_rows,
    ]


def test_rejected_file_is_accepted_after_correction(spark, inbox, output):
    good_file_summary = ("good.csv", 2, 0, None, True, 2)
    assert load(spark, csv_loads.load_strictly, inbox, output) == to_multiset(
        [good_file_summary, ("bad.csv", 3, 2, 3, False, 0)]
    )
    (inbox / "bad.csv").write_text(f"{HEADER}\n2,2021-04-01,5\n")
    assert load(spark, csv_loads.load_strictly, inbox, output) == to_multiset(
        [good_file_summary, ("bad.csv", 1, 0, None, True, 1)]
    )


def test_interrupted_full_run_produces_same_outputs_on_retry(spark, inbox, output):
    with stop_before_commit("shops_that_closed", 1), pytest.raises(Stopped):
        full_run.run(spark, str(inbox), output)
    outputs = full_run.run(spark, str(inbox), output)
    assert outputs.preview.collect() == [
        (1, 1, "open", day(0), day(0)),
        (2, 1, "closed", day(1), day(29)),
        (3, 1, "open", day(30), OPEN_END_DATE),
        (4, 2, "open", day(90), OPEN_END_DATE),
    ]
    assert rows(outputs.dimension) == rows(outputs.preview.drop("row_no"))
    assert outputs.shops_that_closed.collect() == [(1,)]
    assert [row.num_shops_open for row in outputs.open_shops.collect()] == [1] + [2] * 7
    assert StoredTable(spark, f"{output}/rejected_lines").read().count() == 2


def test_parses_custom_headers_and_date_formats(spark, tmp_path):
    dates = ["02/01/2021", "20210103", "2021-1-4", "2021-03-14 02:30:00"]
    dates += ["2021-01-05 24:00:00", "30/02/2021", "2/1/2021"]
    (tmp_path / "a.csv").write_text(
        "\n".join(["Tag,Filiale,Bons", *(f"{date},7,1" for date in dates)])
    )
    patterns = ["dd/MM/yyyy", "yyyyMMdd", "yyyy-M-d", "yyyy-MM-dd HH:mm:ss"]
    layout = csv_feed.CsvLayout(["filiale", "tag", "bons"], patterns)
    with csv_feed.parsed_files(
        csv_feed.read_files(spark, str(tmp_path)), layout
    ) as parsed_df:
        actual = [
            row.reason or row.trans_date
            for row in parsed_df.orderBy("line_no").collect()[1:]
        ]
    assert actual == [day(1), day(2), day(3), day("2021-03-14"), "date", "date", "date"]


def test_valid_raw_lines_are_not_cached_materialized_or_shuffled(spark, inbox, capsys):
    paths_before = list_scratch_tables(spark)
    csv_feed.ParsedCsvFiles(csv_feed.read_files(spark, str(inbox))).activity().explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in ("Exchange", "InMemoryTableScan", "FileScan text")
    )
    scratch_tables = [
        pq.read_table(path).to_pydict()
        for path in list_scratch_tables(spark) - paths_before
    ]
    materialized_lines = {
        line for table in scratch_tables for line in table.get("raw_line", [])
    }
    assert materialized_lines == {None, HEADER, "", "2,2021-02-30,5"}


def test_full_run_rejected_lines_match_quarantine(
    spark, awkward_source, output, either_join
):
    paths_before = list_scratch_tables(spark)
    full_run.shop_status_full_run(spark, awkward_source, output=output)
    assert list_scratch_tables(spark) == paths_before
    rejected_rows = rows(read_stored(spark, f"{output}/rejected_lines"))
    assert rejected_rows and rejected_rows == rows(
        csv_loads.activity_csv_quarantine(spark, awkward_source)
    )
