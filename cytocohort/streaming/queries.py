"""Named queries that run a stream over all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from cytocohort.runtime.scratch import new_output_location
from cytocohort.sources.deliveries import delivery_path
from cytocohort.streaming.live import LiveTables
from cytocohort.streaming.readings import FeedValidation, SampleShares
from cytocohort.streaming.sheets import ArmMeans, BaselineCounts, DailyIntake, SheetLoad


def _run_stream(
    kind: type[LiveTables], spark: SparkSession, data_dir: str, **options: str
) -> LiveTables:
    tables = kind(spark, new_output_location(spark, "stream"), **options)
    return tables.catch_up(delivery_path(data_dir, kind.delivery))


def stream_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sheet rows into a typed table, deduplicated by sample."""
    return _run_stream(SheetLoad, spark, data_dir).read("samples")


def stream_arm_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute sample counts and mean shares per arm for the responder chart."""
    return _run_stream(ArmMeans, spark, data_dir).read("means")


def stream_baseline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the report's breakdowns of baseline samples and subjects."""
    return _run_stream(BaselineCounts, spark, data_dir).read("counts")


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and unloadable rows that each project sends per day."""
    return _run_stream(DailyIntake, spark, data_dir).read("intake")


def stream_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate deduplicated readings against the store; return accepted and quarantined rows."""
    tables = _run_stream(FeedValidation, spark, data_dir, store=data_dir)
    readings_df = tables.read("accepted").union(tables.read("quarantine"))
    return readings_df.select(
        "reading_id", "sample_id", "population", "count", "status"
    )


def stream_sample_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group readings by sample and incrementally compute each complete sample's frequencies."""
    return _run_stream(SampleShares, spark, data_dir).read("shares").drop("revision")
