"""Smoke tests for the CLI commands that the worked example doesn't cover, run on a minimal trial."""

from pathlib import Path

import pytest

from cytocohort.catalog import QUERIES
from cytocohort.cli import main
from cytocohort.sources.results import read_result
from cytocohort.sources.store import open_store
from cytocohort.sources.versions import get_current_version
from tests.datasets import (
    START_TIME,
    TEN_SAMPLES_CSV,
    make_sheet_row,
    make_store_tables,
    write_folder,
)
from tests.support import collect_sorted_tuples


@pytest.fixture
def trial(spark, tmp_path) -> str:
    """Write a store containing sample s0, a sample sheet that adds s1, a recount of s1 and a withdrawal of s0."""
    reading = {"reading_id": 1, "sample_id": "s1", "population": "b_cell", "count": 110}
    return write_folder(
        tmp_path / "trial",
        **make_store_tables([{"counts": [10, 20, 30, 15, 25]}]),
        sample_sheet=[make_sheet_row(1)],
        count_feed=[reading | {"measured_at": START_TIME, "received_at": START_TIME}],
        withdrawals=[{"request_id": 1, "sample_id": "s0", "requested_at": START_TIME}],
    )


def run(*args: str | Path) -> None:
    assert main(list(map(str, args))) == 0


def test_store_lifecycle(spark, trial, tmp_path, capsys):
    results_dir = tmp_path / "results"
    run("merge", f"{trial}/sample_sheet.parquet", trial)
    run("withdraw", f"{trial}/withdrawals.parquet", trial)
    run("analyze", trial, results_dir)
    run("refresh", f"{trial}/count_feed.parquet", trial, results_dir)
    run("recount", f"{trial}/count_feed.parquet", trial)

    b_cells_df = open_store(spark, trial).cell_counts.where("population = 'b_cell'")
    assert collect_sorted_tuples(b_cells_df, "sample_id", "count") == [("s1", 110)]
    summary_df = read_result(get_current_version(spark, str(results_dir)), "summary")
    assert collect_sorted_tuples(summary_df)[0] == (
        "s1",
        200,
        "b_cell",
        110,
        pytest.approx(55),
    )

    run("locate", trial)
    listed_names = [
        line.split("\t")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert {"projects", "patients", "samples", "cell_counts", "(superseded)"} <= set(
        listed_names
    )


def test_scans_and_loads_csv_files(spark, tmp_path, capsys):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "good.csv").write_text(TEN_SAMPLES_CSV)
    (input_dir / "cut.csv").write_text(TEN_SAMPLES_CSV + '"prj')
    run("scan-files", input_dir, tmp_path / "scan")
    stdout = capsys.readouterr().out
    assert "10 records" in stdout
    assert "cut.csv|malformed" in stdout
    run("load-files", input_dir, tmp_path / "store")
    assert open_store(spark, str(tmp_path / "store")).samples.count() == 10


def test_assigns_new_samples_to_saved_profiles(spark, trial, tmp_path):
    new_data_dir = write_folder(
        tmp_path / "later", **make_store_tables([{"counts": [11, 19, 31, 14, 25]}])
    )
    run("fit", "profiles", trial, tmp_path / "profiles")
    run("assign", tmp_path / "profiles", new_data_dir, tmp_path / "placed")
    assignments_df = get_current_version(spark, str(tmp_path / "placed")).read(
        "assignments"
    )
    assert collect_sorted_tuples(assignments_df) == [("s0", 0, pytest.approx(2))]


def test_stream_and_query_publish_their_tables(spark, trial, tmp_path):
    stream_args = [
        "stream",
        "feed-validation",
        f"{trial}/count_feed.parquet",
        f"{tmp_path}/feed",
    ]
    assert main(stream_args) == 1
    run(*stream_args, "--store", trial)
    quarantine_df = get_current_version(spark, f"{tmp_path}/feed").read("quarantine")
    assert collect_sorted_tuples(quarantine_df, "status") == [("unknown_sample",)]

    run("query", "sample_totals", trial, "--output", tmp_path / "totals")
    totals_df = get_current_version(spark, f"{tmp_path}/totals").read("sample_totals")
    assert collect_sorted_tuples(totals_df) == [("s0", 100)]


def test_rejected_reload_returns_nonzero_exit_code(trial, tmp_path, capsys):
    (tmp_path / "sheet.csv").write_text(TEN_SAMPLES_CSV.replace("s02", "s01"))
    assert main(["reload", f"{tmp_path}/sheet.csv", trial]) == 1
    assert "refused" in capsys.readouterr().err


def test_missing_store_reports_error(spark, tmp_path, capsys):
    assert main(["analyze", f"{tmp_path}/nowhere", f"{tmp_path}/results"]) == 1
    assert "nowhere" in capsys.readouterr().err


def test_help_and_readme_list_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in QUERIES
        if f"{name}: " not in help_text or f"`{name}`" not in readme
    ] == []
