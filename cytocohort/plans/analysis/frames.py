"""Denormalized views of the store, used as inputs to the analyses.

Most analyses use the *wide* format: one row per sample, with a column per population and a
`total_count`. This shuffles a fifth as many rows as the long format and needs no window for sample
totals. Orphaned rows are excluded.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytocohort.functions.numeric import percent
from cytocohort.functions.sql import all_of, exprs, over
from cytocohort.functions.text import normalize_case, population_position
from cytocohort.operators.false_discovery import FALSE_DISCOVERY_RATE, adjust_few
from cytocohort.operators.joins import lookup_join
from cytocohort.operators.packing import ColumnPacker
from cytocohort.operators.rows import fill_missing_keys, create_literal_df
from cytocohort.plans.analysis.cohorts import Cohort
from cytocohort.schema import DAY, LABELS, POPULATIONS
from cytocohort.sources.store import Store

SUMMARY_COLUMNS = ("sample", "total_count", "population", "count", "percentage")
METADATA_COLUMNS = ("project", "subject", "age", "sex", *LABELS, DAY)

_SHEET_NAMES = {
    "project_code": "project",
    "subject_code": "subject",
    "sample_id": "sample",
}
_SAMPLE_PACKER = ColumnPacker(LABELS, [DAY])
_PATIENT_PACKER = ColumnPacker(["project", "subject", "sex"], ["age"])


def _join_parent_tables(df: DataFrame, store: Store, spread_by: str) -> DataFrame:
    with_patients = lookup_join(df, store.patients, ["patient_id"], spread_by=spread_by)
    return lookup_join(
        with_patients, store.projects, ["project_id"], spread_by=spread_by
    )


def denormalize_store(store: Store) -> DataFrame:
    """Return one row per cell count, joined with its sample, patient and project."""
    return store.cell_counts.join(
        _join_parent_tables(store.samples, store, "sample_id"), "sample_id"
    )


def get_long_counts(store: Store) -> DataFrame:
    """Return `denormalize_store` with the sample sheet names `project`, `subject` and `sample`."""
    return denormalize_store(store).withColumnsRenamed(_SHEET_NAMES)


def enrich_patients(store: Store) -> DataFrame:
    """Return one row per patient, with the `project` and `subject` codes."""
    patients = lookup_join(
        store.patients, store.projects, ["project_id"], spread_by="patient_id"
    )
    return patients.withColumnsRenamed(_SHEET_NAMES)


def enrich_samples(store: Store) -> DataFrame:
    """Join each sample with its patient and project, including samples without counts."""
    return _join_parent_tables(store.samples, store, "sample_id").withColumnsRenamed(
        _SHEET_NAMES
    )


def pivot_counts_by_sample(
    cell_counts: DataFrame, panel: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Pivot to one row per `sample`, with population counts (null if missing) and `total_count`."""
    return cell_counts.groupBy(expr("sample_id AS sample")).agg(
        *exprs(*(f"sum(if(population = '{p}', count, NULL)) AS {p}" for p in panel)),
        expr("sum(count) AS total_count"),
    )


def with_total_count(counts: DataFrame) -> DataFrame:
    """Add `total_count`, the sum of the five count columns. It is null if any count is null."""
    return counts.selectExpr("*", f"{' + '.join(POPULATIONS)} AS total_count")


def get_wide_samples(store: Store, uncounted_too: bool = False) -> DataFrame:
    """Return samples in wide format. Set `uncounted_too` to keep those without any counts."""
    join_type = "left" if uncounted_too else "inner"
    counts = pivot_counts_by_sample(store.cell_counts, store.panel)
    return enrich_samples(store).join(counts, "sample", join_type)


def _pack_samples(store: Store) -> DataFrame:
    """Return `enrich_samples` reduced to `sample` and the packed `METADATA_COLUMNS`."""
    enriched = enrich_samples(
        replace(store, samples=_SAMPLE_PACKER.pack(store.samples))
    )
    return _PATIENT_PACKER.pack(enriched).select(
        "sample", _SAMPLE_PACKER.column, _PATIENT_PACKER.column
    )


def _unpack_samples(wide_df: DataFrame, panel: Sequence[str]) -> DataFrame:
    unpacked = _SAMPLE_PACKER.unpack(_PATIENT_PACKER.unpack(wide_df))
    return unpacked.select("sample", *METADATA_COLUMNS, *panel, "total_count")


def get_full_wide_samples(store: Store) -> DataFrame:
    """Return `get_wide_samples` without the ID columns.

    This shuffles less data when all rows and columns are needed.
    """
    counts = pivot_counts_by_sample(store.cell_counts, store.panel)
    return _unpack_samples(_pack_samples(store).join(counts, "sample"), store.panel)


def get_sorted_wide_samples(store: Store) -> DataFrame:
    """Return `get_wide_samples` without the ID columns, sorted by sample.

    One range shuffle both sorts the samples and co-locates them with their counts, so the joined
    rows are never shuffled.
    """
    counts = pivot_counts_by_sample(store.cell_counts, store.panel).selectExpr(
        "*", "true AS _counted"
    )
    count_cols = (*store.panel, "total_count")
    sample_window = over(["sample"])
    wide_df = (
        _pack_samples(store)
        .unionByName(counts, allowMissingColumns=True)
        .where("sample IS NOT NULL")
        .repartitionByRange("sample")
        .selectExpr(
            f"* EXCEPT ({', '.join(count_cols)})",
            *(f"max({name}) {sample_window} AS {name}" for name in count_cols),
            f"max(_counted) {sample_window} AS _has_counts",
        )
        .where("_has_counts AND _counted IS NULL")
        .sortWithinPartitions("sample")
    )
    return _unpack_samples(wide_df, store.panel)


def normalize_labels(samples: DataFrame) -> DataFrame:
    """Normalize the case of the label and sex columns so that case variants group together."""
    return samples.withColumns(
        {name: expr(normalize_case(name)) for name in (*LABELS, "sex")}
    )


def get_cohort_samples(store: Store, cohort: Cohort) -> DataFrame:
    """Return a cohort's samples in wide format, with normalized labels."""
    return normalize_labels(cohort.members(get_wide_samples(store)))


def compute_frequencies(
    wide_df: DataFrame, *columns: str, panel: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Unpivot to long format: `columns`, `total_count`, `population`, `count` and `percentage`.

    The percentage is null if the total is 0. Each sample's rows are emitted in code-point order of
    population, so input sorted by sample produces fully sorted output.
    """
    return (
        wide_df.unpivot([*columns, "total_count"], sorted(panel), "population", "count")
        .where("count IS NOT NULL")
        .selectExpr("*", f"{percent('count', 'total_count')} AS percentage")
    )


def compute_shares(
    wide_df: DataFrame, *columns: str, panel: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Return `columns`, `population` and `percentage` for samples with a nonzero total."""
    nonzero_samples = wide_df.where("total_count <> 0")
    return compute_frequencies(nonzero_samples, *columns, panel=panel).drop(
        "count", "total_count"
    )


def summarize_frequencies(
    wide_df: DataFrame,
    metadata_cols: Sequence[str] = (),
    panel: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Return the frequency summary: `SUMMARY_COLUMNS` followed by any `metadata_cols`."""
    return compute_frequencies(wide_df, "sample", *metadata_cols, panel=panel).select(
        *SUMMARY_COLUMNS, *metadata_cols
    )


def counts_to_percentages(wide_df: DataFrame, *columns: str) -> DataFrame:
    """Convert wide-format counts to percentages, dropping rows whose total is 0."""
    return wide_df.where("total_count <> 0").selectExpr(
        *columns, *(f"{percent(name, 'total_count')} AS {name}" for name in POPULATIONS)
    )


def filter_complete_samples(wide_df: DataFrame, at_least: int = 0) -> DataFrame:
    """Keep samples with a positive total and all five counts present and >= `at_least`."""
    return wide_df.where(
        all_of(["total_count > 0", *(f"{p} >= {at_least}" for p in POPULATIONS)])
    )


def pool_samples(wide_df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Sum sample counts into one wide row per key, casting to double to avoid overflow."""
    sum_exprs = (
        f"sum(CAST({name} AS double)) AS {name}"
        for name in (*POPULATIONS, "total_count")
    )
    return wide_df.groupBy(*keys).agg(*exprs(*sum_exprs, *agg_exprs))


def fill_missing_populations(
    df: DataFrame, zeros: Sequence[str], populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Add a row for each missing population, with 0 in the `zeros` columns.

    `df` must have at most one row per population.
    """
    expected_keys = create_literal_df(
        df.sparkSession, ["population"], zip(dict.fromkeys(populations))
    )
    return fill_missing_keys(expected_keys, df, zeros)


def adjust_over_populations(
    test_results: DataFrame,
    fdr: float = FALSE_DISCOVERY_RATE,
    panel: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Apply false discovery rate correction to one test per population and sort in panel order."""
    return adjust_few(test_results, fdr).orderBy(
        expr(population_position("population", panel))
    )
