"""Streaming tables built from incoming sample sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cytocohort.functions.fields import MISSING_PLACEHOLDER
from cytocohort.functions.numeric import utc_date
from cytocohort.functions.sql import exprs
from cytocohort.operators.joins import flag_possible_matches
from cytocohort.operators.rows import first_per_key
from cytocohort.plans.analysis.baseline import BREAKDOWN_KEY, breakdown_members
from cytocohort.plans.analysis.cohorts import BASELINE, RESPONSE
from cytocohort.plans.analysis.frames import compute_shares, with_total_count
from cytocohort.plans.loading.sheet import parse_rows_with_raw, parse_rows
from cytocohort.runtime.scratch import cached
from cytocohort.schema import POPULATIONS, SHEET_COLUMNS
from cytocohort.sources.versions import DraftVersion, Version
from cytocohort.streaming.live import (
    BATCH_TIME,
    IS_FIRST_BATCH,
    LiveTables,
    MergeFunction,
    append_only,
    deduplicate_stream,
)


def _keep_first_row_per_sample(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["sample"], "line_no").drop("n_rows")


def _make_aggregate_merge(agg_func: str, keys: Sequence[str]) -> MergeFunction:
    """Build a merge function that groups by `keys` and applies `agg_func` to all other columns."""

    def merge(rows: DataFrame) -> DataFrame:
        agg_exprs = (
            f"{agg_func}({name}) AS {name}" for name in rows.columns if name not in keys
        )
        return rows.groupBy(*keys).agg(*exprs(*agg_exprs))

    return merge


class SheetLoad(LiveTables):
    """Maintains `samples`: each sample's loadable row with the lowest `line_no` across all batches.

    `quarantine` holds the raw unloadable rows, along with their `bad_columns`.
    """

    delivery = "sample_sheet"
    merges = {"samples": _keep_first_row_per_sample, "quarantine": append_only}

    def changes(self, stream: DataFrame) -> DataFrame:
        return parse_rows_with_raw(stream).selectExpr(
            "line_no",
            *SHEET_COLUMNS,
            "loadable",
            "bad_columns",
            "if(loadable, NULL, _raw) AS raw",
        )

    def apply(self, batch: DataFrame, draft: DraftVersion) -> None:
        loadable_df = batch.where("loadable").select("line_no", *SHEET_COLUMNS)
        self.merge_recent(draft, "samples", _keep_first_row_per_sample(loadable_df))
        unloadable_df = batch.where("NOT loadable").select("raw.*", "bad_columns")
        self.merge_recent(draft, "quarantine", unloadable_df)


class ArmMeans(LiveTables):
    """Maintains `means`, the sample count and mean share for each population and arm.

    A new sample adds its row with the lowest `line_no` to the running `sums`. If a lower `line_no`
    arrives later, the old row is retracted and the new one is added. It is also recorded in
    `corrections` so it can be retracted in turn. Samples never seen in the cohort are not recorded.
    """

    delivery = "sample_sheet"
    merges = {
        "sums": _make_aggregate_merge("sum", ["population", "response"]),
        "corrections": _keep_first_row_per_sample,
    }

    def changes(self, stream: DataFrame) -> DataFrame:
        counts_struct = f"struct(lower(response) AS response, {', '.join(POPULATIONS)})"
        return (
            parse_rows(stream)
            .where("loadable")
            .selectExpr(
                "*",
                BATCH_TIME,
                f"if({RESPONSE.condition()}, {counts_struct}, NULL) AS row",
            )
            .groupBy("sample")
            .agg(
                *exprs(
                    f"{IS_FIRST_BATCH} AS is_new",
                    "min(line_no) AS line_no",
                    "min(struct(line_no, batch_time)).batch_time = max(batch_time) AS is_better",
                    "any(row IS NOT NULL) AS matters",
                    "min_by(row, line_no) AS kept",
                    "min_by(row, struct(batch_time, line_no)) AS first_kept",
                )
            )
            .where("is_better AND matters")
        )

    def apply(self, batch: DataFrame, draft: DraftVersion) -> None:
        with cached(batch):
            updates_df = batch.where("NOT is_new")
            retractions_df = _build_sum_deltas(
                self._summed_rows(updates_df, draft.base), "summed", sign=-1
            )
            deltas_df = self.merges["sums"](
                _build_sum_deltas(batch, "kept").union(retractions_df)
            )
            sums_df = self.merge_all(draft, "sums", deltas_df).where("n_samples > 0")
            self.merge_recent(
                draft, "corrections", updates_df.select("sample", "line_no", "kept")
            )
        mean_expr = "CAST(sum_pct AS double) / n_samples AS mean_pct"
        draft.write(
            "means",
            sums_df.selectExpr("population", "response", "n_samples", mean_expr),
        )

    @staticmethod
    def _summed_rows(updates_df: DataFrame, base_version: Version) -> DataFrame:
        """Return, as `summed`, the row included in the published sums for each updated sample."""
        if "corrections" not in base_version.tables or updates_df.isEmpty():
            return updates_df.selectExpr("first_kept AS summed")
        corrections_df = flag_possible_matches(
            base_version.read("corrections"), updates_df, "sample", "is_due"
        )
        latest_df = _keep_first_row_per_sample(
            corrections_df.where("is_due")
        ).selectExpr("sample", "struct(kept) AS note")
        return updates_df.join(latest_df, "sample", "left").selectExpr(
            "if(note IS NULL, first_kept, note.kept) AS summed"
        )


def _build_sum_deltas(
    samples_df: DataFrame, struct_col: str, sign: int = 1
) -> DataFrame:
    """Compute signed sum deltas from the counts in `struct_col`. Decimals keep retractions exact."""
    return compute_shares(
        with_total_count(samples_df.select(f"{struct_col}.*")), "response"
    ).selectExpr(
        "population",
        "response",
        f"{sign}L AS n_samples",
        f"CAST({sign} * percentage AS decimal(38, 18)) AS sum_pct",
    )


class BaselineCounts(LiveTables):
    """Maintains `counts`, the report's breakdowns of distinct baseline samples and subjects."""

    delivery = "sample_sheet"
    merges = {"counts": _make_aggregate_merge("sum", BREAKDOWN_KEY)}

    def changes(self, stream: DataFrame) -> DataFrame:
        baseline_df = BASELINE.members(parse_rows(stream)).where("loadable")
        return deduplicate_stream(breakdown_members(baseline_df))

    def apply(self, batch: DataFrame, draft: DraftVersion) -> None:
        deltas_df = batch.groupBy(*BREAKDOWN_KEY).agg(*exprs("count(*) AS n"))
        self.merge_all(draft, "counts", deltas_df)


class DailyIntake(LiveTables):
    """Maintains `intake`, the total and unloadable row counts per project and UTC sent date."""

    delivery = "sample_sheet"
    # Counts increase monotonically, so the maximum is the latest value.
    merges = {"intake": _make_aggregate_merge("max", ["sent_date", "project"])}

    def changes(self, stream: DataFrame) -> DataFrame:
        dated_df = stream.selectExpr("*", f"{utc_date('sent_at')} AS sent_date")
        return (
            parse_rows(dated_df.where("sent_at IS NOT NULL"), "sent_date")
            .fillna({"project": MISSING_PLACEHOLDER})
            .groupBy("sent_date", "project")
            .agg(*exprs("count(*) AS n_rows", "count_if(NOT loadable) AS n_unloadable"))
        )

    def apply(self, batch: DataFrame, draft: DraftVersion) -> None:
        self.merge_recent(draft, "intake", batch)
