import pyarrow.parquet as pq
import pytest

from tests.support import create_arrow_table, day, make_timestamp
from tradespan.cli import main
from tradespan.jobs import JOBS
from tradespan.sources.inputs import SCHEMAS
from tradespan.sources.stored import StoredTable

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def csv_file(tmp_path):
    # The last line is intentionally invalid.
    path = tmp_path / "activity.csv"
    path.write_text(
        "SHOP_ID,DATE,N_TRANS\n1,2021-01-01,4\n1,2021-01-31,6\nx,2021-01-01,1\n"
    )
    return str(path)


def test_run_prints_dimension_and_both_reports(csv_file, tmp_path, capsys):
    main(
        ["run", csv_file, str(tmp_path / "output"), "--days", "2021-01-01..2021-06-30"]
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|2|1|closed|2021-01-02|2021-01-30|" in stdout
    assert "|shops_that_had_closed_periods|" in stdout
    assert "|2021-04-01|1|" in stdout and "2021-07-01" not in stdout
    assert "|shop_id|1|" in stdout


def test_run_table_accepts_custom_table_and_column_names(tmp_path, capsys):
    pq.write_table(
        create_arrow_table([(1, day(0)), (1, day(30))], "STORE int, DATE date"),
        tmp_path / "sales.parquet",
    )
    name_args = ["--table", "sales", "--shop-column", "store", "--date-column", "DATE"]
    main(["run-table", str(tmp_path), str(tmp_path / "output"), *name_args])
    assert "|2|1|closed|2021-01-02|2021-01-30|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_run_table_parses_string_columns_in_lenient_mode(tmp_path, capsys):
    records = [("1", "01.01.2021"), ("1", "31.01.2021"), ("none", "15.01.2021")]
    pq.write_table(
        create_arrow_table(records, "shop_id string, trans_date string"),
        tmp_path / "shop_activity.parquet",
    )
    main(
        [
            "run-table",
            str(tmp_path),
            str(tmp_path / "output"),
            "--date-patterns",
            "dd.MM.yyyy",
            "--lenient",
        ]
    )
    assert "|2|1|closed|2021-01-02|2021-01-30|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_run_accepts_custom_headers_and_date_formats(tmp_path, capsys):
    (tmp_path / "sales.csv").write_text(
        "day,store,sales\n01/01/2021,1,4\n31/01/2021,1,6\n"
    )
    layout_args = [
        "--headers",
        "store",
        "day",
        "sales",
        "--date-patterns",
        "dd/MM/yyyy",
    ]
    main(["run", str(tmp_path / "sales.csv"), str(tmp_path / "output"), *layout_args])
    assert "|2|1|closed|2021-01-02|2021-01-30|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_backfill_processes_all_years_in_one_run(spark, source_of, tmp_path):
    source = source_of(
        shop_activity=[(1, day(400 * year), 1, make_timestamp(0)) for year in range(3)]
    )
    main(["backfill", source, str(tmp_path)])
    assert StoredTable(spark, str(tmp_path)).progress["years_done"] == [
        2021,
        2022,
        2023,
    ]


@pytest.mark.parametrize(("flags", "n_rows"), [([], 2), (["--strict"], 0)])
def test_load_populates_activity_table(spark, csv_file, tmp_path, flags, n_rows):
    main(["load", csv_file, str(tmp_path / "output"), *flags])
    assert (
        StoredTable(spark, str(tmp_path / "output/activity")).read().count() == n_rows
    )


def test_job_accepts_parameters_as_cli_options(spark, source_of, tmp_path):
    source = source_of(
        shop_activity=[(1, day(offset), 1, make_timestamp(9)) for offset in (0, 5)]
    )
    main(
        [
            "job",
            "closed_periods",
            source,
            "--min-gap-days",
            "5",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [
        (1, day(1), day(4), 4)
    ]


def test_stream_processes_available_landing_files(spark, tmp_path_factory):
    landing_dir, output_dir = (
        tmp_path_factory.mktemp(name) for name in ("landing", "output")
    )
    pq.write_table(
        create_arrow_table(
            [(1, 7, "app", make_timestamp(0), make_timestamp(0))],
            SCHEMAS["till_receipts"],
        ),
        landing_dir / "1.parquet",
    )
    main(["stream", "daily", str(landing_dir), str(output_dir)])
    assert StoredTable(spark, str(output_dir / "daily")).read().collect() == [
        (7, day(0), 1, make_timestamp(0), make_timestamp(0))
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
