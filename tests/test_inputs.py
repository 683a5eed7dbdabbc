from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    OPEN_END_DATE,
    day,
    create_activity_df,
    make_timestamp,
    list_scratch_tables,
)
from tradespan.plans.dimension.core import shop_dimension_from_table
from tradespan.sources.inputs import SchemaError, read_activity
from tradespan.workspace import Scratch, materialize, new_folder, get_shared_folder


@pytest.fixture
def activity_with(spark, tmp_path):
    def write_activity(select_expr):
        spark.sql(f"SELECT {select_expr}").write.parquet(
            str(tmp_path / "shop_activity.parquet")
        )
        return str(tmp_path)

    return write_activity


def test_read_activity_widens_types_and_casts_timestamps_to_ntz(spark, activity_with):
    source = activity_with(
        "7 AS SHOP_ID, DATE'2021-01-01' AS trans_date, TIMESTAMP'2021-11-07 09:30:00Z' AS loaded_at"
    )
    activity_df = read_activity(spark, source, "loaded_at")
    assert activity_df.dtypes == [
        ("shop_id", "bigint"),
        ("trans_date", "date"),
        ("loaded_at", "timestamp_ntz"),
    ]
    assert activity_df.collect() == [
        (7, day(0), make_timestamp("2021-11-07", hours=9.5))
    ]


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ("7 AS shop_id", "no column trans_date"),
        ("7 AS shop_id, 20210101 AS trans_date", "int, but must be date"),
        (
            "7.0D AS shop_id, DATE'2021-01-01' AS trans_date",
            "double, but must be bigint",
        ),
    ],
)
def test_rejects_incompatible_schema(spark, activity_with, columns, message):
    with pytest.raises(SchemaError, match=message):
        shop_dimension_from_table(spark, activity_with(columns))


@pytest.mark.parametrize(
    ("shop", "date"),
    [
        ("' 007'", "'2021-01-01 '"),
        ("CAST(7 AS DECIMAL(20, 2))", "'01/01/2021'"),
        ("7", "TIMESTAMP_NTZ'2021-01-01 23:59:59'"),
        ("7", "TIMESTAMP'2021-01-01 00:30:00Z'"),
    ],
)
def test_casts_ids_and_dates_from_strings_decimals_and_timestamps(
    spark, activity_with, shop, date
):
    source = activity_with(f"{shop} AS shop_id, {date} AS trans_date")
    dimension_df = shop_dimension_from_table(
        spark, source, date_patterns=["yyyy-MM-dd", "dd/MM/yyyy"]
    )
    assert dimension_df.collect() == [(7, "open", day(0), OPEN_END_DATE)]


@pytest.mark.parametrize(
    ("bad", "message"),
    [("'x7', '2021-01-01'", "shop_id.*x7"), ("NULL, '2021-02-30'", "date")],
)
def test_malformed_values_raise_unless_lenient(spark, activity_with, bad, message):
    source = activity_with(
        f"* FROM VALUES ('7', '2021-01-01'), (NULL, NULL), ({bad}) AS t(shop_id, trans_date)"
    )
    with pytest.raises(PySparkException, match=f"unreadable {message}"):
        shop_dimension_from_table(spark, source).collect()
    assert shop_dimension_from_table(spark, source, lenient=True).collect() == [
        (7, "open", day(0), OPEN_END_DATE)
    ]


def test_reads_tables_from_catalog(spark):
    spark.sql("CREATE SCHEMA retail")
    create_activity_df(spark, [(1, day(0))]).write.saveAsTable("retail.shop_activity")
    assert shop_dimension_from_table(spark, "catalog:retail").collect() == [
        (1, "open", day(0), OPEN_END_DATE)
    ]


def test_new_folder_uses_configured_checkpoint_dir(spark):
    assert new_folder(spark, "work").startswith(
        f"{spark.conf.get('spark.checkpoint.dir')}/work-"
    )


def test_scratch_context_cleans_up_only_its_own_tables(spark):
    external_df = materialize(spark.range(1))
    initial_tables = list_scratch_tables(spark)
    with Scratch(spark) as outer:
        with Scratch(spark) as inner:
            state_df = inner.keep(materialize(spark.range(2)))
        for _ in range(3):
            state_df = outer.replace_all(state_df.union(external_df))
            assert len(list_scratch_tables(spark) - initial_tables) == 1
        result_df = outer.keep(state_df)
    assert (
        external_df.count(),
        result_df.count(),
        len(list_scratch_tables(spark) - initial_tables),
    ) == (1, 5, 1)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
