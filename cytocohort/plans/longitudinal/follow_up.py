"""Patient retention and switches between response arms."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytocohort.functions.numeric import percent
from cytocohort.functions.sql import exprs, over
from cytocohort.operators.running import BLOCK, assign_sorted_blocks
from cytocohort.plans.analysis.cohorts import RESPONSE, Cohort
from cytocohort.plans.analysis.frames import enrich_patients
from cytocohort.schema import DAY
from cytocohort.sources.store import Store


def compute_retention(store: Store) -> DataFrame:
    """Compute patient retention per project and day.

    Counts enrolled patients (those with a day-0 sample), how many were seen on each day, and how
    many were seen on or after it.
    """
    patient_window = over(["patient_id"])
    visit_days = (
        store.samples.where(f"{DAY} >= 0")
        .select("patient_id", DAY)
        .distinct()
        .selectExpr(
            "*",
            f"min({DAY}) {patient_window} AS first_day",
            f"max({DAY}) {patient_window} AS last_day",
        )
        .where("first_day = 0")
    )
    return (
        visit_days.join(enrich_patients(store), "patient_id")
        .groupBy("project", DAY)
        .agg(*exprs("count(*) AS n_seen", f"count_if({DAY} = last_day) AS n_leaving"))
        .selectExpr(
            "project",
            DAY,
            f"sum(n_leaving) {over(['project'])} AS n_enrolled",
            "n_seen",
            f"sum(n_leaving) {over(['project'], [f'{DAY} DESC'])} AS n_followed",
        )
        .selectExpr("*", f"{percent('n_followed', 'n_enrolled')} AS retention_pct")
    )


def find_response_switches(store: Store, cohort: Cohort = RESPONSE) -> DataFrame:
    """Find patients with cohort samples in both response arms and summarize their switches.

    Each sample starts as its own segment of the patient's history. Segments are merged within
    sorted blocks and then across blocks, so no single task needs all of a patient's samples.
    """
    order_by = [DAY, "sample_id"]
    samples = cohort.members(store.samples).selectExpr(
        "patient_id", *order_by, "response"
    )
    segments = assign_sorted_blocks(samples, ["patient_id", *order_by]).selectExpr(
        "*",
        f"{DAY} AS first_day",
        "int(lower(response) = 'yes') AS n_yes",
        "int(lower(response) = 'no') AS n_no",
        "lower(response) AS first_response",
        "lower(response) AS last_response",
        "0 AS n_switches",
        "CAST(NULL AS bigint) AS first_switch_day",
    )
    block_segments = _merge_segments(segments, ["patient_id", BLOCK], order_by)
    switchers = _merge_segments(block_segments, ["patient_id"], [BLOCK]).where(
        "n_yes > 0 AND n_no > 0"
    )
    patient_codes = enrich_patients(store).select("patient_id", "project", "subject")
    return patient_codes.join(switchers.drop("first_day"), "patient_id")


def _merge_segments(
    segments: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Merge consecutive segments per key, counting response switches at segment boundaries."""
    sort_key = f"struct({', '.join(order_by)})"
    is_switch = (
        f"coalesce(lag(last_response) {over(keys, order_by)} <> first_response, false)"
    )
    return (
        segments.withColumn("switched", expr(is_switch))
        .groupBy(*keys)
        .agg(
            *exprs(
                "min(first_day) AS first_day",
                "sum(n_yes) AS n_yes",
                "sum(n_no) AS n_no",
                f"min_by(first_response, {sort_key}) AS first_response",
                f"max_by(last_response, {sort_key}) AS last_response",
                "sum(n_switches) + count_if(switched) AS n_switches",
                "min(if(switched, first_day, first_switch_day)) AS first_switch_day",
            )
        )
    )
