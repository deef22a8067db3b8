from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from tidemark import cli
from tidemark.commands import COMMANDS
from tidemark.queries.catalog import QUERIES
from tidemark.sources.lake import ASSET_FEATURES, MART_VOLATILITY
from tidemark.streaming.trades import DRAWDOWN_ALERTS


@pytest.fixture
def run(spark, lake, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command, *options: cli.main([command, "--lake", lake.root, *options])


def test_commands_run_end_to_end_from_history_import_to_dashboard(
    spark, run, lake, messy_folder, tmp_path, capsys
):
    input_args = ("--inputs", messy_folder)
    assert (
        run("init")
        == run("import-history", *input_args)
        == run("stage-prices")
        == run("stage-sentiment")
        == 0
    )
    assert run("merge-dimension") == run("merge-fact") == run("features") == 0
    assert_matches_sql(lake.read(MART_VOLATILITY), "mart_volatility", messy_folder)
    assert_matches_sql(lake.read(ASSET_FEATURES), "compute_features", messy_folder)

    assert run("stream", "--job", "drawdown-alerts", *input_args) == 0
    assert_matches_sql(
        lake.read(DRAWDOWN_ALERTS), "stream_drawdown_alerts", messy_folder
    )

    count_sql = (
        "SELECT symbol, count(*) AS row_count FROM stg_market_prices GROUP BY symbol"
    )
    assert run("sql", "--statement", count_sql, "--output", f"{tmp_path}/counts") == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/counts"), "rows_per_symbol", messy_folder
    )

    assert run("dashboard", "--symbols", "S3", "S2", "--first", "2025-02-01") == 0
    assert "|S2 " in capsys.readouterr().out


def test_failed_check_sets_exit_code_only_when_enforced(run):
    assert run("gates", "--now", "2025-03-31T10:00+02:00") == 0
    assert run("gates", "--enforce") == 1
    assert run("build", "--enforce") == 0


def test_dashboard_displays_demo_data(run, capsys):
    assert run("dashboard", "--demo") == 0
    assert "|AUR " in capsys.readouterr().out


def test_catalog_query_can_be_listed_and_exported(
    spark, run, messy_folder, tmp_path, capsys
):
    assert cli.main(["list-queries"]) == 0
    assert "top_movers: The ten biggest" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "--name",
                "top_movers",
                "--folder",
                messy_folder,
                "--output",
                f"{tmp_path}/movers",
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/movers"), "top_movers", messy_folder
    )


def test_all_commands_and_queries_have_help_text():
    assert all(function.__doc__ for function in (*COMMANDS.values(), *QUERIES.values()))
    assert all(name in cli.build_parser().format_help() for name in COMMANDS)
