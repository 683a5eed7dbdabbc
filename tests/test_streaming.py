"""Tests that streaming jobs produce the same tables regardless of arrival order, failures and restarts."""

import random
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    OPEN_END_DATE,
    Stopped,
    create_arrow_table,
    to_multiset,
    day,
    expected_history,
    create_activity_df,
    make_timestamp,
    query_duckdb,
    rows,
    run_with_row_metrics,
    list_scratch_tables,
    stop_before_commit,
)
from tradespan.definitions import get_reference_sql
from tradespan.sources import csv_feed
from tradespan.sources.files import Folder
from tradespan.sources.inputs import SCHEMAS, stream_table
from tradespan.sources.stored import StoredTable
from tradespan.streaming import csv_ingest, dimension, lateness, receipts
from tradespan.streaming.batches import is_new_batch


class StreamHarness:
    """Test harness that runs a streaming job against a landing folder."""

    def __init__(self, spark, folder, job, table=None):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.table = table
        self.landing = folder / "landing"
        self.landing.mkdir()

    def land(self, records):
        file_stem = str(len(list(self.landing.iterdir())))
        if self.table is None:
            (self.landing / f"{file_stem}.csv").write_text(
                "\n".join([csv_feed.HEADER, *records])
            )
        else:
            pq.write_table(
                create_arrow_table(records, SCHEMAS[self.table]),
                self.landing / f"{file_stem}.parquet",
            )
        return self

    def drain(self, max_files=None):
        if self.table is None:
            stream_df = csv_feed.stream_files(self.spark, str(self.landing), max_files)
        else:
            stream_df = stream_table(
                self.spark, str(self.landing), self.table, max_files
            )
        self.job(stream_df, str(self.folder)).awaitTermination()

    def drain_with_a_stop(self, table, version):
        with stop_before_commit(table, version), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            self.drain()
        self.drain()

    def read(self, table):
        return StoredTable(self.spark, str(self.folder / table)).read()

    def assert_meets(self, table, job, source):
        columns, expected = query_duckdb(source, get_reference_sql(job))
        assert rows(self.read(table).select(columns)) == to_multiset(expected)


def split_randomly(source, table):
    records = [
        tuple(row.values())
        for row in pq.read_table(Path(source) / f"{table}.parquet").to_pylist()
    ]
    random.Random(1).shuffle(records)
    return records[::2], records[1::2]


def apply_changes(changes_df):
    """Rebuild the dimension from its change feed, validating each change against the replica's current state."""
    replica = {}
    for change in changes_df.orderBy("batch_id").collect():
        key = (change.shop_id, change.valid_from)
        assert (change.change_kind == "insert") == (key not in replica)
        assert replica.pop(key, (None, None)) == (
            change.old_status,
            change.old_valid_to,
        )
        if change.change_kind != "delete":
            replica[key] = (change.new_status, change.new_valid_to)
    return to_multiset(
        (shop, status, valid_from, valid_to)
        for (shop, valid_from), (status, valid_to) in replica.items()
    )


def test_replay_change_feed_reproduces_dimension(spark, awkward_source):
    changes_df = dimension.stream_dimension_change_feed(spark, awkward_source)
    assert apply_changes(changes_df) == to_multiset(
        query_duckdb(
            awkward_source, get_reference_sql(dimension.stream_dimension_upsert)
        )[1]
    )


def test_alerts_fire_on_event_time_and_are_retracted_or_resolved(spark, tmp_path):
    job = partial(
        dimension.maintain_dimension, followers={"alerts": dimension.update_alerts}
    )
    stream = StreamHarness(spark, tmp_path, job, "shop_activity")

    def ingest_and_get_alerts(*trading_days):
        stream.land(
            [(shop, day(offset), 1, make_timestamp(0)) for shop, offset in trading_days]
        ).drain()
        return rows(stream.read("alerts"))

    assert ingest_and_get_alerts((1, 0), (2, 0), (3, 29)) == to_multiset([])
    assert ingest_and_get_alerts((3, 30)) == to_multiset(
        [(1, day(0), day(30), None), (2, day(0), day(30), None)]
    )
    assert ingest_and_get_alerts((1, 20), (2, 40)) == to_multiset(
        [(2, day(0), day(30), day(40))]
    )


def test_downstream_table_added_later_is_backfilled(spark, tmp_path):
    stream = StreamHarness(
        spark,
        tmp_path,
        partial(dimension.maintain_dimension, followers={}),
        "shop_activity",
    )
    stream.land([(1, day(0), 1, make_timestamp(0))]).drain()
    stream.job = partial(
        dimension.maintain_dimension, followers={"changes": dimension.append_changes}
    )
    stream.land([(2, day(0), 1, make_timestamp(0))]).drain()
    assert apply_changes(stream.read("changes")) == to_multiset(
        (shop, "open", day(0), OPEN_END_DATE) for shop in (1, 2)
    )


@pytest.mark.parametrize(
    ("job", "feed", "table", "defined_by"),
    [
        (
            receipts.maintain_daily_activity,
            "till_receipts",
            "daily",
            receipts.stream_daily_activity,
        ),
        (
            receipts.maintain_sessions,
            "till_receipts",
            "sessions",
            receipts.stream_trading_sessions,
        ),
        (
            lateness.watch_lateness,
            "shop_activity",
            "lateness",
            lateness.stream_out_of_order_rows,
        ),
    ],
)
def test_out_of_order_rows_are_processed_exactly_once_across_restart(
    spark, tmp_path, awkward_source, job, feed, table, defined_by
):
    stream = StreamHarness(spark, tmp_path, job, feed)
    first_batch, second_batch = split_randomly(awkward_source, feed)
    stream.land(first_batch).drain()
    stream.land(second_batch).drain_with_a_stop(table, 2)
    stream.assert_meets(table, defined_by, awkward_source)


def test_receipts_are_flagged_once_with_auto_broadcast_disabled(
    spark, tmp_path, awkward_source, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = partial(receipts.flag_receipts_while_closed, source=awkward_source)
    stream = StreamHarness(spark, tmp_path, job, "till_receipts")
    first_batch, second_batch = split_randomly(awkward_source, "till_receipts")
    stream.land(first_batch).land(second_batch + first_batch).drain(max_files=1)
    stream.assert_meets(
        "flagged", receipts.stream_receipts_while_closed, awkward_source
    )


def test_sessions_split_at_gap_boundary_and_merge_on_late_receipt(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, receipts.maintain_sessions, "till_receipts")

    def ingest_and_get_sessions(*sales):
        stream.land(
            [
                (receipt_id, shop, None, sold_at, make_timestamp(99))
                for receipt_id, shop, sold_at in sales
            ]
        ).drain()
        return rows(stream.read("sessions"))

    start = make_timestamp(0)
    at_gap = make_timestamp(30)
    within_gap = make_timestamp(30, microseconds=-1)
    unsplit_session = (2, start, within_gap, 2)
    initial_sessions = ingest_and_get_sessions(
        (1, 1, start), (2, 1, at_gap), (3, 2, start), (4, 2, within_gap)
    )
    assert initial_sessions == to_multiset(
        [(1, start, start, 1), (1, at_gap, at_gap, 1), unsplit_session]
    )
    assert ingest_and_get_sessions(
        (5, 1, make_timestamp(15)), (1, 1, start)
    ) == to_multiset([(1, start, at_gap, 3), unsplit_session])


def test_csv_files_are_ingested_exactly_once_across_restart(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, csv_ingest.ingest_files)
    stream.land(["1,2021-01-01,5", "01,2021-01-01,5"]).drain()
    # The last line is intentionally invalid.
    stream.land(["1,2021-01-01,5", "2,2020-06-01,5", "TOTAL,,10"]).drain_with_a_stop(
        "trading_days", 2
    )
    assert rows(stream.read("trading_days")) == to_multiset(
        [(1, day(0), 3, 2), (2, day("2020-06-01"), 1, 1)]
    )
    assert stream.read("rejected_lines").drop("file_name").collect() == [
        (4, "TOTAL,,10", "shop_id")
    ]


def test_deduplicates_after_compaction_and_config_change(spark, tmp_path, setting):
    old_receipt, new_receipt = (
        (receipt_id, 7, None, make_timestamp(receipt_id), make_timestamp(9))
        for receipt_id in (0, 1)
    )
    stream = StreamHarness(
        spark, tmp_path, receipts.maintain_daily_activity, "till_receipts"
    )
    stream.land([old_receipt]).drain()
    with stop_before_commit("daily", 2), pytest.raises(StreamingQueryException):
        stream.land([old_receipt, new_receipt]).drain()
    daily_table = StoredTable(spark, str(tmp_path / "daily"))
    daily_table.replace(daily_table.read())
    setting("spark.tradespan.partitionDays", "1")
    stream.land([old_receipt, new_receipt]).drain()
    assert rows(stream.read("daily").select("trans_date", "n_trans")) == to_multiset(
        [(day(0), 1), (day(1), 1)]
    )
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )


def test_live_stream_continues_after_replay_and_replay_is_idempotent(
    spark, tmp_path, source_of
):
    old_receipt, new_receipt = (
        (receipt_id, 7, None, make_timestamp(0), make_timestamp(receipt_id))
        for receipt_id in (1, 2)
    )
    source = source_of(till_receipts=[old_receipt])
    stream = StreamHarness(
        spark, tmp_path, receipts.maintain_daily_activity, "till_receipts"
    )
    receipts.stream_daily_activity(spark, source, output=str(tmp_path))
    stream.land([old_receipt, new_receipt]).drain()
    assert stream.read("daily").collect() == [
        (7, day(0), 2, make_timestamp(0), make_timestamp(0))
    ]
    assert (
        receipts.stream_daily_activity(spark, source, output=str(tmp_path))
        .first()
        .n_trans
        == 2
    )
    with pytest.raises(ValueError, match="began with"):
        receipts.stream_daily_activity(
            spark,
            source_of(till_receipts=[old_receipt, new_receipt]),
            output=str(tmp_path),
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (lateness.stream_out_of_order_rows, "lateness"),
        (csv_ingest.stream_csv_ingest, "trading_days"),
    ],
)
def test_replay_resumes_after_batch_and_file_delivery_failures(
    spark, tmp_path, awkward_source, job, table
):
    replay = partial(job, spark, awkward_source, output=str(tmp_path))
    original_rename = Folder.rename

    def rename_or_fail(folder, name, new_name):
        if new_name.endswith("delivery-2"):
            raise Stopped(new_name)
        original_rename(folder, name, new_name)

    with stop_before_commit(table, 2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        replay()
    with mock.patch.object(Folder, "rename", rename_or_fail), pytest.raises(Stopped):
        replay()
    assert rows(replay()) == to_multiset(
        query_duckdb(awkward_source, get_reference_sql(job))[1]
    )


def test_batch_rewrites_only_affected_partitions_and_drops_scratch_tables(
    spark, tmp_path
):
    stream = StreamHarness(
        spark, tmp_path, dimension.maintain_dimension, "shop_activity"
    )
    initial_scratch_tables = list_scratch_tables(spark)
    ingested_records = []

    def ingest_and_get_rewritten_rows(*trading_days):
        ingested_records.extend(
            batch := [
                (shop, day(offset), 1, make_timestamp(0))
                for shop, offset in trading_days
            ]
        )
        stream.land(batch).drain()
        assert rows(stream.read("dimension").drop("last_active")) == expected_history(
            ingested_records
        )
        tables = [
            StoredTable(spark, str(tmp_path / name)) for name in ("dimension", "alerts")
        ]
        replaced_folders = [
            set(table.folders(table.version - 1)) - set(table.folders())
            for table in tables
        ]
        return [
            [row for folder in folders for row in pq.read_table(folder).to_pylist()]
            for folders in replaced_folders
        ]

    ingest_and_get_rewritten_rows(
        *((shop, offset) for shop in range(40) for offset in (0, 100, 200, 300))
    )
    periods, alerts = ingest_and_get_rewritten_rows((1, 301), (2, 400))
    assert (
        {period["valid_to"] for period in periods} == {OPEN_END_DATE}
        and len(periods) < 20
        and alerts == []
    )
    # Splitting a closure rewrites all periods ending in the same 30-day partition, including shop 2's open period.
    periods, _ = ingest_and_get_rewritten_rows((3, 250))
    assert {period["valid_to"] for period in periods} == {day(299), day(300)}
    assert list_scratch_tables(spark) == initial_scratch_tables


def test_reprocessing_shop_skips_months_before_late_row(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, lateness.watch_lateness, "shop_activity")
    stream.land(
        [
            (1, day(offset), 1, make_timestamp(offset + 1))
            for offset in (10, 40, 70, 100)
        ]
    ).drain()
    january_folder, february_folder, *_ = StoredTable(
        spark, str(tmp_path / "arrivals")
    ).folders()
    for path in [
        *Path(january_folder).glob("*.parquet"),
        *Path(february_folder).glob("*.parquet"),
    ]:
        path.write_text("made unreadable for the test, so that reading it would fail")
    stream.land(
        [(1, day(120), 1, make_timestamp(65)), (1, day(35), 1, make_timestamp(65))]
    ).drain()
    assert stream.read("lateness").select(
        "n_rows", "n_behind", "max_days_behind"
    ).collect() == [(6, 3, 50)]


def test_lateness_metrics_shuffle_once_with_many_out_of_order_rows(
    spark, tmp_path, source_of, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "1k")
    uploads = [
        (day(offset), 1, make_timestamp(offset + (1 if offset % 10 else 5)))
        for offset in range(600)
    ]
    records = [(shop, *upload) for upload in uploads for shop in range(20)]
    job = partial(
        lateness.stream_out_of_order_rows, spark, source_of(shop_activity=records)
    )
    result_df, n_rows_moved = run_with_row_metrics(spark, tmp_path, job)
    assert rows(result_df) == to_multiset((shop, 600, 60, 3) for shop in range(20))
    # Each row is written to the landing folder, shuffled and written to the arrivals table, then shuffled once to
    # compute lateness. The remaining steps run on monthly aggregates.
    assert len(records) < n_rows_moved < 5 * len(records)


def test_lateness_is_correct_across_buckets_of_skewed_shop(
    spark, tmp_path, source_of, monkeypatch, either_join
):
    monkeypatch.setattr(lateness, "_ROWS_PER_LANE", 20)
    randrange = random.Random(2).randrange
    loads = [
        (shop, randrange(100))
        for shop, n_rows in [(1, 400), (2, 90), (3, 10)]
        for _ in range(n_rows)
    ]
    records = [
        (shop, day(load_offset - randrange(6)), 1, make_timestamp(load_offset))
        for shop, load_offset in loads
    ]
    records += records[:1] * 60
    stream = StreamHarness(spark, tmp_path, lateness.watch_lateness, "shop_activity")
    recent_records = [record for record in records if record[3] > make_timestamp(45)]
    stream.land(
        [record for record in records if record[3] <= make_timestamp(45)]
        + recent_records[::2]
    ).drain()
    stream.land(recent_records[1::2]).drain()
    stream.assert_meets(
        "lateness", lateness.stream_out_of_order_rows, source_of(shop_activity=records)
    )


def test_rejects_stale_checkpoint(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(create_activity_df(spark, []), batch_id=5)
    assert (is_new_batch(table, 5), is_new_batch(table, 6)) == (False, True)
    with pytest.raises(RuntimeError, match="batch 0 after batch 5"):
        is_new_batch(table, 0)
