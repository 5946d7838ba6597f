"""The normalized store: projects > patients > samples > cell_counts.

A store is either a versioned location published by the jobs, or an unversioned folder containing
`projects.parquet`, `patients.parquet`, `samples.parquet` and `cell_counts.parquet`.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cytocohort.runtime import files
from cytocohort.runtime.scratch import new_output_location
from cytocohort.schema import POPULATIONS, STORE_SCHEMAS, STORE_TABLES
from cytocohort.sources.versions import (
    DraftVersion,
    TableMetadata,
    Version,
    get_current_version,
    next_version,
)

# Metadata keys that persist across versions until a full reload: the store's allowed populations
# and the digests of the updates applied to it.
PANEL_KEY = "populations"
UPDATES_KEY = "updates"


def get_panel(version: Version) -> tuple[str, ...]:
    """Return the ordered populations of a store version or a published results version."""
    return tuple(version.notes.get(PANEL_KEY, POPULATIONS))


@dataclass(frozen=True)
class Store:
    """The four tables of a store version and its panel of allowed populations."""

    projects: DataFrame
    patients: DataFrame
    samples: DataFrame
    cell_counts: DataFrame
    panel: tuple[str, ...] = POPULATIONS

    @classmethod
    def of(cls, version: Version) -> "Store":
        """Read the four tables of a version, raising an error if any is missing."""
        return cls(*map(version.read, STORE_TABLES), get_panel(version))

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name, with parent tables first."""
        return {name: getattr(self, name) for name in STORE_TABLES}

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


def get_store_version(spark: SparkSession, location: str) -> Version:
    """Return the current store version, treating an unversioned folder of tables as version 0."""
    version = get_current_version(spark, location)
    if version.number == 0:
        for name, schema in STORE_SCHEMAS.items():
            path = f"{version.location}/{name}.parquet"
            if files.exists(spark, path):
                version.tables[name] = TableMetadata([path], schema)
    return version


def open_store(spark: SparkSession, location: str) -> Store:
    """Read the store at `location`, raising an error if it doesn't exist."""
    return Store.of(get_store_version(spark, location))


@contextmanager
def changing(live: Version, keep: Iterable[str] = ()) -> Iterator[DraftVersion]:
    """Wrap `next_version` for incremental updates, carrying over the persistent metadata."""
    with next_version(live, keep) as draft:
        draft.notes.update(_get_persistent_metadata(live))
        yield draft


def _get_persistent_metadata(version: Version) -> dict:
    return {
        key: value
        for key, value in version.notes.items()
        if key in (PANEL_KEY, UPDATES_KEY)
    }


def clone_store(spark: SparkSession, source: str, target: str | None = None) -> str:
    """Create a shallow clone of `source` that can be modified independently; return its location.

    Data files are immutable, so the clone references the source's files instead of copying them.
    """
    target = target or new_output_location(spark, "store")
    source_version = get_store_version(spark, files.require_path(spark, source))
    with next_version(get_current_version(spark, target)) as draft:
        draft.tables.update(source_version.tables)
        draft.notes.update(_get_persistent_metadata(source_version))
    return target
