from __future__ import annotations

import pytest
from support import csv_text, dataset_folder

from tillhouse.cli import main
from tillhouse.jobs.corrections import ANONYMOUS_CUSTOMER_KEY

# Synthetic sales; the second has no sale date.
SALES = [
    {
        "id": "1",
        "sale_date": "1/2/2025",
        "product_name": "ball",
        "sale_total_price": "2.50",
    },
    {"id": "2", "product_name": "rope", "sale_total_price": "4"},
]


@pytest.fixture
def environment(tmp_path) -> dict[str, str]:
    (tmp_path / "export.csv").write_text(csv_text(SALES))
    return {
        "TILLHOUSE_FEED": f"{tmp_path}/*.csv",
        "TILLHOUSE_WAREHOUSE_URL": str(tmp_path / "store"),
    }


@pytest.fixture
def run(spark, environment, capsys):
    def run_command(command: str, status: int = 0) -> str:
        assert main(command.split(), environment, spark) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_stages_run_individually_and_reconcile_fails_after_merge(run, tmp_path):
    assert "staging: 2 rows" in run("load")
    assert "dim_product: 2 rows" in run("star")
    assert "report_time_sales: 1 rows" in run("reports --marts report_time_sales")
    assert "2 months are balanced" in run("reconcile")
    assert "sales_wide: 2 rows" in run(f"export wide --to {tmp_path}/out")
    assert "unchanged: 2 rows" in run("upsert product")
    assert "no row differs" in run("differences")
    assert "fact_sales: 4 rows" in run("merge monday")
    assert "0 rows lost, 2 gained" in run("differences", status=1)
    assert "files_after: 1" in run("compact")
    assert "differ" in run("reconcile", status=1)


def test_drill_top_and_ledger_return_results_after_arrange(run):
    run("run --stages load star")
    run("arrange")
    assert "2.5|" in run("drill --where year=2025 year=2026 --by product_name")
    assert "rope" in run("top product_sales_rank")
    assert "2.5|" in run(f"ledger {ANONYMOUS_CUSTOMER_KEY}")


def test_runs_are_published_refreshed_and_rolled_back(run, tmp_path):
    run("run --stages load star")
    assert "stopped" in run(f"publish first --to {tmp_path}/runs --stop-after 1")
    assert "1-monday" in run(f"refresh monday --to {tmp_path}/marts")
    assert "back at run 0-start" in run(f"rollback --to {tmp_path}/marts")


@pytest.mark.parametrize("headers", ["per-file", "widened", "uniform", "uniform-lines"])
def test_load_supports_alternative_header_modes(run, headers):
    assert "staging: 2 rows" in run(f"load --headers {headers}")


def test_missing_setting_reports_required_env_var(environment, run):
    del environment["TILLHOUSE_FEED"]
    assert "set TILLHOUSE_FEED" in run("load", status=1)


def test_queries_are_listed_and_run_by_name(run):
    assert "The ten best-selling products by units." in run("queries")
    assert "store_revenue_rank" in run(
        f"query top_stores --data {dataset_folder('sf0.001')}"
    )
