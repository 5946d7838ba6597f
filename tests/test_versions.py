"""Tests for atomic multi-table publishing and the location of intermediate files."""

from pathlib import Path
from shutil import copytree
from unittest.mock import Mock

import pytest

from cytocohort.errors import ConcurrentWriteError, CytocohortError
from cytocohort.runtime.scratch import materialize, get_shared_folder
from cytocohort.sources.versions import (
    get_current_version,
    next_version,
    publish_tables,
    list_superseded_folders,
)
from tests.support import collect_sorted_tuples


def test_failed_job_publishes_nothing(spark, tmp_path):
    location = str(tmp_path)
    publish_tables(spark, location, a=spark.range(1), b=spark.range(1))
    failing_df = spark.range(1).selectExpr("bigint(raise_error('disk full')) AS id")
    with pytest.raises(Exception, match="disk full"):
        publish_tables(spark, location, a=spark.range(5), b=failing_df)
    assert collect_sorted_tuples(get_current_version(spark, location).read("a")) == [
        (0,)
    ]

    publish_tables(spark, location, a=spark.range(2))
    assert collect_sorted_tuples(get_current_version(spark, location).read("a")) == [
        (0,),
        (1,),
    ]
    assert [
        Path(folder).name for folder in list_superseded_folders(spark, location)
    ] == [*"abab"]


def test_second_concurrent_writer_fails(spark, tmp_path):
    base_version = get_current_version(spark, str(tmp_path))
    publish_tables(spark, str(tmp_path), winner=spark.range(1))
    with pytest.raises(ConcurrentWriteError), next_version(base_version) as draft:
        draft.write("loser", spark.range(1))
    assert list(get_current_version(spark, str(tmp_path)).tables) == ["winner"]


def test_get_current_version_returns_latest(spark, tmp_path):
    for version_number in range(1, 20):
        with next_version(get_current_version(spark, str(tmp_path))) as draft:
            assert draft.number == version_number


def test_copied_location_reads_its_own_files(spark, tmp_path):
    publish_tables(spark, str(tmp_path / "here"), a=spark.range(3))
    copytree(tmp_path / "here", tmp_path / "over there")
    copied_df = get_current_version(spark, str(tmp_path / "over there")).read("a")
    assert copied_df.count() == 3
    assert all("there" in path for path in copied_df.inputFiles())


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())


def test_cluster_requires_configured_shared_folder():
    cluster_spark = Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(CytocohortError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_spark)
