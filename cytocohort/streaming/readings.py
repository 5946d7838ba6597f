"""Streaming tables built from the instrument count feed, which has at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession

from cytocohort.functions.sql import literal
from cytocohort.operators.rows import first_per_key
from cytocohort.plans.analysis.frames import summarize_frequencies, with_total_count
from cytocohort.plans.maintenance.recounts import latest_counts, with_status
from cytocohort.runtime.scratch import cached
from cytocohort.sources.store import get_panel, get_store_version
from cytocohort.sources.versions import DraftVersion
from cytocohort.streaming.live import LiveTables, append_only, deduplicate_stream


class FeedValidation(LiveTables):
    """Routes each distinct reading to `accepted` or `quarantine`, along with its `status`.

    A reading is validated against the samples in the store at the time it first arrives.
    """

    delivery = "count_feed"
    merges = {"accepted": append_only, "quarantine": append_only}

    def __init__(self, spark: SparkSession, location: str, store: str):
        super().__init__(spark, location)
        self.store = store

    def changes(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream)

    def apply(self, batch: DataFrame, draft: DraftVersion) -> None:
        store_version = get_store_version(self.spark, self.store)
        samples_df = store_version.read("samples")
        panel = get_panel(store_version)
        with cached(batch), cached(
            with_status(batch, samples_df, panel)
        ) as validated_df:
            self.merge_recent(
                draft, "accepted", validated_df.where("status = 'accepted'")
            )
            self.merge_recent(
                draft, "quarantine", validated_df.where("status <> 'accepted'")
            )


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["sample_id", "population"], "-revision").drop("n_rows")


class SampleShares(LiveTables):
    """Maintains `shares`, the current frequencies of every sample that has all five counts.

    The streaming state holds each sample's latest readings, even while the sample is incomplete.
    `revision` is the table version in which a sample last changed.
    """

    delivery = "count_feed"
    merges = {"shares": _get_latest_revisions}

    def changes(self, stream: DataFrame) -> DataFrame:
        return latest_counts(stream)

    def apply(self, batch: DataFrame, draft: DraftVersion) -> None:
        complete_df = with_total_count(batch).where("total_count IS NOT NULL")
        updates_df = summarize_frequencies(complete_df).selectExpr(
            "*", f"{literal(draft.number)} AS revision"
        )
        self.merge_recent(
            draft, "shares", updates_df.withColumnRenamed("sample", "sample_id")
        )
