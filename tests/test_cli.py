import json
import os
import subprocess
import sys
from pathlib import Path
from uuid import uuid4

import pytest

import tallyhouse
from tallyhouse.cli import main
from tests.ledger import write_drop


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run_cli


def test_generate_refresh_and_report(spark, run, tmp_path):
    drop_dir = tmp_path / "landing" / "2024-07-01"
    location_args = ("--location", tmp_path / "bank")
    run(
        "generate",
        drop_dir,
        "--customers",
        20,
        "--transactions",
        321,
        "--as-of",
        "2024-06-30",
    )
    assert (
        run("refresh", "demo", drop_dir, *location_args) == "drop 2024-07-01: loaded\n"
    )
    assert "321" in run("report", "demo", tmp_path / "reports")
    assert "321" in run("dashboard", "demo", tmp_path / "dashboard")
    run("sql", "demo", "SELECT * FROM dim_customers", "--save", tmp_path / "answer")
    assert spark.read.parquet(str(tmp_path / "answer")).count() == 20


def test_refresh_exits_with_error_on_rejected_drop(run, warehouse, tmp_path):
    with pytest.raises(SystemExit, match="missing_file .no CSV file for accounts"):
        run("refresh", warehouse.name, write_drop(tmp_path, accounts=None))


def test_stage_upsert_publish_and_export(run, warehouse, tmp_path):
    write_drop(tmp_path / "archive" / "2024-07-01")
    connection_file = tmp_path / "connection.json"
    connection_file.write_text(
        json.dumps({"url": f"jdbc:derby:memory:{uuid4().hex};create=true"})
    )
    assert "accounts.csv" in run("manifest", tmp_path / "archive")
    run("stage", warehouse.name, tmp_path / "archive")
    run("upsert", warehouse.name, "accounts")
    assert (warehouse.accounts.count(), warehouse.customers.count()) == (5, 0)
    run("rebuild", warehouse.name)
    assert "dim_accounts" in run("unused-folders", warehouse.name)
    assert "merchant_name" in run("publish", warehouse.name, tmp_path / "outbox")
    run("export", warehouse.name, connection_file)


def test_named_query(run, empty_dir):
    assert "false" in run("query", "data_exists", empty_dir)


def test_daily_refreshes_can_run_in_separate_processes(tmp_path):
    conf_args = "--conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=2"
    env = os.environ | {
        "PYSPARK_SUBMIT_ARGS": f"--master local[2] {conf_args} pyspark-shell",
        "PYTHONPATH": str(Path(tallyhouse.__file__).parents[1]),
    }

    def run_in_subprocess(*args):
        command = [sys.executable, "-m", "tallyhouse", *args]
        return subprocess.check_output(
            command, cwd=tmp_path, env=env, text=True, timeout=600
        )

    for day in ("2024-07-01", "2024-07-02"):
        assert (
            run_in_subprocess("refresh", "bank", write_drop(tmp_path / day))
            == f"drop {day}: loaded\n"
        )
    commits = sorted(tmp_path.glob("spark-warehouse/bank.db/commits/*.json"))
    assert "725.75" in run_in_subprocess("report", "bank", str(tmp_path / "reports"))
    assert sorted(commits[0].parent.glob("*.json")) == commits


def test_stage_exports_corrections_and_compaction(run, warehouse, tmp_path):
    drop_dir = write_drop(tmp_path / "archive" / "2024-07-01")
    assert "fault" in run("stage-exports", warehouse.name, tmp_path / "archive")
    assert "loaded" in run("refresh-inferred", warehouse.name, drop_dir)
    assert "loaded" in run(
        "correct", warehouse.name, "2024-07-01", write_drop(tmp_path / "again")
    )
    assert "files_after" in run("compact", warehouse.name, "--rows-per-file", 1)
    assert warehouse.transactions.count() == 6
