"""End-to-end tests that run jobs through the CLI."""

import pyarrow.parquet as pq
import pytest

from matchframe.catalog import QUERIES
from matchframe.cli import main
from matchframe.plans.models.folds import build_season_folds


@pytest.fixture
def run(spark, folder, tiny_dir):
    def run_cli(*args: str, data: str = tiny_dir) -> None:
        main([*args, "--data", data, "--warehouse", folder.path])

    return run_cli


def test_queries_command_lists_every_query_with_description(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
