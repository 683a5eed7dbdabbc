import pytest

from tests.llm.corpus import create_documents_df
from tradespan.llm.__main__ import main
from tradespan.llm.jobs import JOBS
from tradespan.llm.tokens.token_files import read_token_files


def test_job_writes_index_and_token_files(spark, tmp_path):
    create_documents_df(spark, ["Hello world"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["token_file_index", str(tmp_path), f"{tmp_path}/index", f"{tmp_path}/tokens"])
    assert spark.read.parquet(f"{tmp_path}/index").first().n_tokens == 3
    assert read_token_files(spark, f"{tmp_path}/tokens").first().ids == [15496, 995, 0]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
