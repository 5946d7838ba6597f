"""Streaming tables produce the same results regardless of micro-batch boundaries and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from cytocohort.errors import CytocohortError
from cytocohort.sources.versions import (
    DraftVersion,
    get_current_version,
    publish_tables,
)
from cytocohort.streaming.live import LiveTables
from cytocohort.streaming.readings import FeedValidation, SampleShares
from cytocohort.streaming.sheets import ArmMeans, BaselineCounts, DailyIntake, SheetLoad
from tests.datasets import make_sheet_row, write_table
from tests.support import assert_matches_sql, collect_sorted_tuples


@pytest.fixture
def run_with_stops(awkward_dir, tmp_path, monkeypatch):
    """Stream shuffled rows from three files, injecting failures before and after a commit."""
    source_dir = tmp_path / "arrivals"
    original_commit = DraftVersion.commit

    def fail_before_commit(draft: DraftVersion) -> None:
        raise InterruptedError("stopped")

    def fail_after_commit(draft: DraftVersion) -> None:
        original_commit(draft)
        raise InterruptedError("stopped")

    def run(tables: LiveTables) -> LiveTables:
        rows = pq.read_table(f"{awkward_dir}/{tables.delivery}.parquet").to_pylist()
        write_table(source_dir / "0.parquet", tables.delivery, rows[0::3])
        tables.catch_up(str(source_dir))
        write_table(source_dir / "1.parquet", tables.delivery, rows[1::3])
        write_table(source_dir / "2.parquet", tables.delivery, rows[2::3])
        for failing_commit in (fail_before_commit, fail_after_commit):
            monkeypatch.setattr(DraftVersion, "commit", failing_commit)
            with pytest.raises(StreamingQueryException, match="stopped"):
                tables.catch_up(str(source_dir), files_per_batch=1)
        monkeypatch.undo()
        tables.catch_up(str(source_dir), files_per_batch=1)
        assert get_current_version(tables.spark, tables.location).number == 3
        return tables

    return run


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "live")


def test_arm_means(spark, awkward_dir, location, run_with_stops):
    tables = run_with_stops(ArmMeans(spark, location))
    assert_matches_sql(tables.read("means"), awkward_dir, "stream_arm_means")


def test_arm_means_update_when_sample_is_repeatedly_superseded(
    spark, tmp_path, location
):
    batches = [(9, "yes", "yes"), (7, "no", "no"), (8, "yes", "no"), (5, "NA", None)]
    for line_no, response, expected_response in batches:
        row = make_sheet_row(line_no, sample="s", response=response)
        write_table(tmp_path / "arrivals" / f"{line_no}.parquet", "sample_sheet", [row])
        means_df = (
            ArmMeans(spark, location).catch_up(f"{tmp_path}/arrivals").read("means")
        )
        expected = [("b_cell", expected_response, 1, 10.0)] if expected_response else []
        assert (
            collect_sorted_tuples(means_df.where("population = 'b_cell'")) == expected
        )


def test_arm_means_append_only_required_corrections(spark, tmp_path, location):
    def ingest_batch(line_no: int, response: str, samples: str) -> list[str]:
        rows = [
            make_sheet_row(line_no + i, sample=s, response=response)
            for i, s in enumerate(samples)
        ]
        rows.append(make_sheet_row(line_no + 9, sample="donor", condition="healthy"))
        write_table(tmp_path / "arrivals" / f"{line_no}.parquet", "sample_sheet", rows)
        tables.catch_up(f"{tmp_path}/arrivals")
        return get_current_version(spark, location).tables["corrections"].paths

    tables = ArmMeans(spark, location)
    ingest_batch(30, "yes", "abc")
    (previous_path,) = ingest_batch(20, "no", "abc")
    retained_path, latest_path = ingest_batch(10, "yes", "a")
    assert retained_path == previous_path
    assert collect_sorted_tuples(spark.read.parquet(previous_path), "sample") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert collect_sorted_tuples(spark.read.parquet(latest_path), "sample") == [("a",)]
    means_df = tables.read("means").where("population = 'b_cell'")
    assert collect_sorted_tuples(means_df, "response", "n_samples") == [
        ("no", 2),
        ("yes", 1),
    ]


def test_baseline_counts(spark, awkward_dir, location, run_with_stops):
    tables = run_with_stops(BaselineCounts(spark, location))
    assert_matches_sql(tables.read("counts"), awkward_dir, "stream_baseline_counts")


def test_daily_intake(spark, awkward_dir, location, run_with_stops):
    tables = run_with_stops(DailyIntake(spark, location))
    assert_matches_sql(tables.read("intake"), awkward_dir, "stream_daily_intake")


def test_feed_validation(spark, awkward_dir, location, run_with_stops):
    tables = run_with_stops(FeedValidation(spark, location, awkward_dir))
    accepted_df = tables.read("accepted")
    quarantine_df = tables.read("quarantine")
    assert set(collect_sorted_tuples(accepted_df, "status")) == {("accepted",)}
    assert ("accepted",) not in collect_sorted_tuples(quarantine_df, "status")
    combined_df = accepted_df.union(quarantine_df).drop("measured_at", "received_at")
    assert_matches_sql(combined_df, awkward_dir, "stream_feed_validation")


def test_sample_shares(spark, awkward_dir, location, run_with_stops):
    tables = run_with_stops(SampleShares(spark, location))
    assert_matches_sql(
        tables.read("shares").drop("revision"), awkward_dir, "stream_sample_shares"
    )


def test_stream_rejects_existing_tables_without_checkpoint(
    spark, awkward_dir, location
):
    publish_tables(spark, location, intake=spark.range(1))
    with pytest.raises(CytocohortError, match="no checkpoint"):
        DailyIntake(spark, location).catch_up(f"{awkward_dir}/sample_sheet.parquet")
