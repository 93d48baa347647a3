"""The command-line runner writes a query's result where it is told."""

import pytest

from textloom.__main__ import main
from textloom.plans import corpus
from tests.frames import assert_same_rows


def test_runner_writes_the_query_result(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_institutions", sf001, out]) == 0
    assert_same_rows(spark.read.parquet(out), corpus.top_institutions(spark, sf001).toPandas())


def test_runner_lists_queries(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "tag_decode_job" in names and "prepare_text_stream" in names


def test_runner_rejects_unknown_query(sf001, tmp_path):
    with pytest.raises(SystemExit):
        main(["no_such_query", sf001, str(tmp_path / "x")])
