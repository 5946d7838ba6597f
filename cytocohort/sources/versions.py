"""Atomic multi-table publishing with versioned manifests.

A job writes its tables to a new folder, then commits a manifest that lists them:

    <location>/v000002-5f1c09ab/samples/part-...
    <location>/_versions/2.json

Readers use the highest-numbered manifest, so they never see the partial writes of a failed job.
Nothing is overwritten or deleted. Each location supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cytocohort.errors import ConcurrentWriteError, MissingInputError
from cytocohort.runtime import files
from cytocohort.runtime.session import run_concurrently

VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{8}")


@dataclass(frozen=True)
class TableMetadata:
    """A table's data paths and its schema as a DDL string."""

    paths: Sequence[str]
    schema: str


@dataclass
class Version:
    """A snapshot of the tables at a location. Version 0 means nothing has been published."""

    spark: SparkSession
    location: str
    number: int = 0
    tables: dict[str, TableMetadata] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from this version."""
        if name not in self.tables:
            raise MissingInputError(f"No table {name} is published at {self.location}")
        table = self.tables[name]
        return self.spark.read.schema(table.schema).parquet(*table.paths)


class DraftVersion(Version):
    """The uncommitted next version of a location."""

    def __init__(self, base: Version, keep: Iterable[str]):
        retained_tables = {
            name: base.tables[name] for name in keep if name in base.tables
        }
        super().__init__(base.spark, base.location, base.number + 1, retained_tables)
        self.base = base
        self._folder = f"{self.location}/v{self.number:06d}-{uuid.uuid4().hex[:8]}"

    def add(self, name: str, schema: str, after: Sequence[str] = ()) -> str:
        """Register a table and return its output folder. `after` lists existing parts to retain."""
        folder = f"{self._folder}/{name}"
        self.tables[name] = TableMetadata([*after, folder], schema)
        return folder

    def write(self, name: str, df: DataFrame, after: Sequence[str] = ()) -> DataFrame:
        """Write a Parquet table and read it back."""
        folder = self.add(name, df.schema.toDDL(), after)
        df.write.options(**files.COMPACT_PARQUET_OPTIONS).parquet(folder)
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several Parquet tables concurrently and read them back."""
        write_tasks = {
            name: partial(self.write, name, df) for name, df in tables.items()
        }
        return run_concurrently(self.spark, write_tasks)

    def commit(self) -> None:
        """Write the manifest atomically, making this the current version."""
        tables = {
            name: {
                "paths": [self._relative(path) for path in table.paths],
                "schema": table.schema,
            }
            for name, table in sorted(self.tables.items())
        }
        manifest = json.dumps({"tables": tables, "notes": self.notes}, indent=2)
        if not files.create_text_atomically(
            self.spark, _manifest_path(self.location, self.number), manifest
        ):
            raise ConcurrentWriteError(
                f"Another job published to {self.location} in the meantime"
            )

    def _relative(self, path: str) -> str:
        """Make a path relative if it is inside the location, so the location can be moved."""
        prefix = f"{self.location}/"
        return "./" + path.removeprefix(prefix) if path.startswith(prefix) else path


def _manifest_path(location: str, version_number: int) -> str:
    return f"{location}/_versions/{version_number}.json"


def _find_latest_version_number(spark: SparkSession, location: str) -> int:
    """Find the latest version by galloping search. Numbers have no gaps, so no listing is needed."""
    latest, step = 0, 1
    while step:
        if files.exists(spark, _manifest_path(location, latest + step)):
            latest, step = latest + step, step * 2
        else:
            step //= 2
    return latest


def get_current_version(spark: SparkSession, location: str) -> Version:
    """Return the latest published version at a location."""
    location = files.qualify_path(spark, location)
    version_number = _find_latest_version_number(spark, location)
    if version_number == 0:
        return Version(spark, location)
    manifest = json.loads(
        files.read_text(spark, _manifest_path(location, version_number))
    )
    tables = {
        name: TableMetadata(
            [
                location + path[1:] if path.startswith("./") else path
                for path in table["paths"]
            ],
            table["schema"],
        )
        for name, table in manifest["tables"].items()
    }
    return Version(spark, location, version_number, tables, manifest["notes"])


@contextmanager
def next_version(base: Version, keep: Iterable[str] = ()) -> Iterator[DraftVersion]:
    """Yield a draft of the version after `base`, carrying over the tables named in `keep`.

    The draft is committed if the block exits without an exception.
    """
    draft = DraftVersion(base, keep)
    yield draft
    draft.commit()


def publish_tables(spark: SparkSession, location: str, **tables: DataFrame) -> Version:
    """Publish a new version containing only the given Parquet tables."""
    with next_version(get_current_version(spark, location)) as draft:
        draft.write_all(tables)
    return draft


def list_superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """List table folders of earlier or aborted versions that the current one doesn't reference.

    They can be deleted once no reader or clone needs them; that is left to a retention policy.
    """
    version = get_current_version(spark, location)
    referenced_paths = {
        path for table in version.tables.values() for path in table.paths
    }
    version_folders = [
        f"{version.location}/{name}"
        for name in files.list_names(spark, version.location)
        if (match := VERSION_FOLDER_PATTERN.fullmatch(name))
        and int(match[1]) <= version.number
    ]
    table_folders = (
        f"{parent}/{name}"
        for parent in version_folders
        for name in files.list_names(spark, parent)
    )
    return [folder for folder in table_folders if folder not in referenced_paths]
