"""Incremental updates to published tables from a stream, applying each batch exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cytocohort.errors import CytocohortError
from cytocohort.functions.sql import exprs
from cytocohort.runtime import files
from cytocohort.sources.deliveries import read_stream_with_schema
from cytocohort.sources.versions import DraftVersion, get_current_version, next_version

MergeFunction = Callable[[DataFrame], DataFrame]

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# In a stream, current_timestamp() returns the batch timestamp, even on replay. This lets an
# aggregation detect whether a key was seen in an earlier batch.
BATCH_TIME = "current_timestamp() AS batch_time"
IS_FIRST_BATCH = "min(batch_time) = max(batch_time)"

# Key in `Version.notes` for the ID of the last batch included in that version.
_BATCH_ID = "batch_id"

_stream_start_lock = Lock()


def append_only(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. This is the merge function for batches that never overlap."""
    return rows


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives.

    `dropDuplicates` would shuffle all duplicates to one task; aggregating combines them map-side.
    """
    return (
        stream.selectExpr("*", BATCH_TIME)
        .groupBy(*stream.columns)
        .agg(*exprs(f"{IS_FIRST_BATCH} AS is_new"))
        .where("is_new")
        .select(*stream.columns)
    )


class LiveTables(ABC):
    """Base class for tables at one location that are updated from a stream of deliveries.

    Each batch publishes one version of all the tables along with its batch ID, so batches replayed
    after a restart can be detected. The stream's checkpoint is stored in the same location.
    """

    #: The delivery type that the stream reads.
    delivery: str
    #: Per-table function that merges rows across batches. It must be associative: merging
    #: incrementally must give the same result as merging all at once.
    merges: Mapping[str, MergeFunction]

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan whose new and updated rows make up each batch."""

    @abstractmethod
    def apply(self, batch: DataFrame, draft: DraftVersion) -> None:
        """Write a batch's changes to the draft version."""

    def start(
        self, source: str, files_per_batch: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the stream over the Parquet files at `source`."""
        checkpoint = f"{self.location}/_checkpoint"
        has_tables = get_current_version(self.spark, self.location).number > 0
        if has_tables and not files.exists(self.spark, checkpoint):
            raise CytocohortError(
                f"{self.location} has tables but no checkpoint to resume from"
            )
        changes_df = self.changes(
            read_stream_with_schema(self.spark, source, self.delivery, files_per_batch)
        )
        writer = changes_df.writeStream.outputMode("update").foreachBatch(self._publish)
        if trigger:
            writer = writer.trigger(**trigger)
        with _use_state_store_defaults(self.spark):
            return writer.start(checkpointLocation=checkpoint)

    def catch_up(self, source: str, files_per_batch: int | None = None) -> "LiveTables":
        """Process all files that have arrived at `source` since the last run, then stop."""
        self.start(source, files_per_batch, availableNow=True).awaitTermination()
        return self

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last published batch."""
        version = get_current_version(self.spark, self.location)
        rows = version.read(name)
        return self.merges[name](rows) if len(version.tables[name].paths) > 1 else rows

    def merge_all(self, draft: DraftVersion, name: str, rows: DataFrame) -> DataFrame:
        """Merge rows into a small table with a full rewrite, and return the whole table."""
        return self._merge(draft, name, rows, parts_kept=0)

    def merge_recent(self, draft: DraftVersion, name: str, rows: DataFrame) -> None:
        """Merge rows into a large table, compacting only its most recent parts.

        Parts hold 1, 2, 4, ... batches, one per set bit of the version number. After n batches
        there are at most log2(n) + 1 parts, and each row has been written at most that many times.
        """
        self._merge(draft, name, rows, parts_kept=draft.number.bit_count() - 1)

    def _merge(
        self, draft: DraftVersion, name: str, rows: DataFrame, parts_kept: int
    ) -> DataFrame:
        """Merge `rows` with the parts after the first `parts_kept`. `rows` must be pre-merged."""
        parts = draft.base.tables[name].paths if name in draft.base.tables else []
        if recent_parts := parts[parts_kept:]:
            existing_df = draft.spark.read.schema(rows.schema).parquet(*recent_parts)
            rows = self.merges[name](existing_df.unionByName(rows))
        return draft.write(name, rows, after=parts[:parts_kept])

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        current_version = get_current_version(self.spark, self.location)
        if current_version.notes.get(_BATCH_ID, -1) >= batch_id:
            # A replayed batch must still be evaluated so that Spark commits its state.
            batch.write.format("noop").mode("append").save()
            return
        with next_version(current_version) as draft:
            draft.notes[_BATCH_ID] = batch_id
            self.apply(batch, draft)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to streams started in this block, unless already configured.

    Without watermarks, state grows with the number of keys, so use RocksDB instead of the heap.
    State partitions are never coalesced, so local mode uses only one per core.
    """
    defaults = {STATE_STORE_SETTING: ROCKSDB}
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _stream_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
