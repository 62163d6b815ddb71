"""End-to-end CLI tests, from ingesting synthetic landing files through to erasure."""

import pytest

from regsnap.cli import main
from regsnap.jobs import discover_jobs
from tests.made_up import append_parquet_file, raw_row, siren_of, count_values


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a command, checks its exit status and returns its stdout."""

    def run_command(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


def test_warehouse_lifecycle(spark, run, warehouse, tmp_path):
    root = warehouse.root
    landing_dir = tmp_path / "landing"
    run("sample", landing_dir, "--establishments", 600, "--months", 2)
    assert "1200" in run("ingest", root, landing_dir)
    run("build", root, "--database", "registry")
    assert count_values(spark.table("registry.commune_mart")) == count_values(
        warehouse.mart.read()
    )
    assert count_values(warehouse.test_history.rows(), "status") == {"pass": 30}
    assert "2026-08-05|raw_etablissements|1200" in run(
        "monitor", root, "--run-date", "2026-08-05"
    )

    append_parquet_file(landing_dir, [raw_row(900, code_departement="45")])
    run("ingest", root, landing_dir)
    assert spark.table("registry.staging_establishments").count() == 1_201
    assert "skipped" in run("build", root, "--gated", status=1)
    assert run("reload", root) == "reloaded: 2026-01\n"
    assert count_values(spark.table("registry.establishment_fact")) == count_values(
        warehouse.fact.rows()
    )

    assert "FIRME 900" in run("access", root, siren_of(900))
    assert "(1 ligne(s))" in run(
        "erase", root, "--siren", siren_of(900), "--reason", "courrier"
    )
    assert "SUCCES" in run("audit-log", root)
    assert "|true" in run("run", "erasure_verification", root)
    assert "|30 " in run("run", "quality_run_summary", root)
    assert "|1200" in run("run", "volume_last_7_days", root, "--run-date", "2026-08-06")
    query = (
        f"SELECT denomination FROM establishment_fact WHERE siren = '{siren_of(900)}'"
    )
    assert "[EFFACE]" in run("sql", root, query)

    bad_file_id = (
        warehouse.load_history.rows().filter("rows_loaded = 1").first().file_id
    )
    assert run("undo", root, "--hollow") == "0 rows removed\n"
    assert run("undo", root, "--files", bad_file_id) == "1 rows removed\n"
    run("build", root, "--select", "fact", "--full-refresh")
    assert warehouse.fact.read().count() == 1_200
    assert run("restore", root, "--files", bad_file_id) == "1 rows restored\n"

    run("roll-back", root)
    assert "[EFFACE]" in run("sql", root, query)
    assert "inserted    |1201" in run("merge", root, "--since", "2026-01-01")
    assert run("compact", root) == "2 data files\n"
    assert "rows_purged" in run("purge", root)
    assert spark.table("registry.staging_establishments").count() == 1_201
    run("monitor", root)
    assert (
        spark.newSession().table("registry.volume_last_7_days").first().total_rows
        == 1_201
    )


def test_nonexistent_warehouse_is_not_treated_as_empty(run, tmp_path):
    with pytest.raises(SystemExit, match="nothing has been ingested"):
        run("erase", tmp_path / "typo", "--siren", siren_of(1))
    assert not (tmp_path / "typo").exists()


def test_jobs_are_listed_and_run_by_name(spark, run, data_root, tmp_path):
    assert len(run("jobs").splitlines()) == len(discover_jobs())
    input_dir = data_root / "sf0.001"
    output_dir = tmp_path / "result"
    run(
        "run",
        "volume_snapshot",
        input_dir,
        "--run-date",
        "2030-01-02",
        "--output",
        output_dir,
    )
    assert str(spark.read.parquet(str(output_dir)).first().check_date) == "2030-01-02"
    with pytest.raises(SystemExit, match="takes no root"):
        run("run", "null_profile", input_dir, "--root", tmp_path)
