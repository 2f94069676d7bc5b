"""Tests for the CLI and the query catalogue."""

from pathlib import Path

import pytest

from advancebook import cli
from advancebook.registry import get_all_queries
from advancebook.reports.queries import status_summary
from tests.support import assert_matches_sql


def test_list_prints_all_query_names(capsys):
    cli.main(["list"])
    query_names = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    }
    assert query_names == set(get_all_queries())


def test_catalogue_documents_all_queries():
    catalogue = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in get_all_queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in catalogue


def test_run_prints_or_writes_result(spark, tiny_dir, tmp_path, capsys):
    cli.main(["run", "status_summary", tiny_dir])
    assert "BLOQUEADO" in capsys.readouterr().out
    cli.main(["run", "status_summary", tiny_dir, "--output", str(tmp_path / "out")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), status_summary, tiny_dir
    )


def test_unknown_query_exits_with_usage_error(tiny_dir):
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_query", tiny_dir])
