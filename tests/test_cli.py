from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pricetide import cli
from pricetide.plans.registry import QUERIES
from pricetide.sources.shop import SCHEMAS
from pricetide.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows, write_table
from tests.tiny_shop import FIRST, SECOND, write_tiny_shop

# Command -> (output table, column, expected sorted values) for the tiny shop dataset.
EXPECTED_OUTPUTS = {
    "queue-messages": ("ledger", "channel", ["chat", "feed"]),
    "load-pages": ("history", "cents", [0, 0, 10_000, 11_000, 12_000]),
    "stream-pages": ("history", "cents", [0, 0, 10_000, 11_000, 12_000]),
    "load-prices": ("history", "cents", [0, 10_000, 15_000]),
    "stream-prices": ("history", "cents", [0, 100, 10_000, 15_000]),
    "repair-prices": ("history", "cents", [900, 10_000]),
    "refresh-figures": ("daily_figures", "status", ["ok"]),
    "watch-prices": ("current_prices", "price", [1, 9]),
    "watch-figures": ("live_figures", "end_total", [100]),
    "watch-jumps": ("alerts", "change_pct", [-99, 50]),
    "watch-scraper": ("capture_hours", "n_captures", [3]),
    "watch-retries": ("fetch_slots", "n_captures", [1, 2]),
    "show-series --products arroz sal": ("price_series", "cents", [0, 10_000]),
    "load-together --run-date=2024-01-02": (
        "history",
        "product",
        ["arroz"] * 3 + ["yerba"] * 2,
    ),
    "load-and-refresh": ("daily_figures", "change_pct", [0, 10, 20]),
}


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the commands concurrently in separate warehouses and return their completed futures."""
    base_dir = tmp_path_factory.mktemp("commands")
    write_tiny_shop(base_dir / "shop")

    def run(name: str) -> Warehouse:
        cli.main(
            [
                *name.split(),
                f"--data={base_dir / 'shop'}",
                f"--warehouse={base_dir / name}",
            ]
        )
        return Warehouse(spark, base_dir / name)

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run, name) for name in EXPECTED_OUTPUTS}


@pytest.mark.parametrize("name", EXPECTED_OUTPUTS)
def test_command_populates_output_table(finished, name):
    table, column, expected = EXPECTED_OUTPUTS[name]
    output_df = getattr(finished[name].result(), table).read()
    assert [value for (value,) in collect_sorted_rows(output_df, column)] == expected


def test_queries_read_data_loaded_by_daily_run(spark, command, shop, tmp_path, capsys):
    requests = [(1, ["arroz"], None, None)]
    write_table(
        Path(shop.path("dashboard_requests")), requests, SCHEMAS["dashboard_requests"]
    )
    with pytest.raises(FileNotFoundError, match="no history"):
        command("query", "month_to_date")
    command("daily-run", f"--run-date={SECOND}")

    def run_query(name, *columns):
        command("query", name, f"--output={tmp_path / name}")
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / name)), *columns)

    assert run_query("dashboard_history", "price_date", "price") == [
        (FIRST, 100),
        (SECOND, 110),
    ]
    assert run_query("month_to_date", "as_of", "change_pct") == [
        (FIRST, 0),
        (SECOND, 10),
    ]
    assert run_query("report_calendar", "as_of") == [(FIRST,), (SECOND,)]
    capsys.readouterr()
    command("list-unavailable", f"--start={FIRST}", f"--end={SECOND}")
    assert "yerba" in capsys.readouterr().out


def test_daily_run_requires_run_date(command, capsys):
    with pytest.raises(SystemExit):
        command("daily-run")
    assert "--run-date" in capsys.readouterr().err


def test_guide_documents_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__} |" in guide


def test_cli_lists_and_runs_queries(spark, shop, tmp_path, capsys):
    cli.main(["list"])
    assert "period_change" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    cli.main(
        ["query", "distinct_history", "--data", shop.folder, "--output", output_path]
    )
    assert spark.read.parquet(output_path).count() == 3
