"""Baseline mean counts for every combination of labels, with all subtotals.

Using `cube` with a distinct patient count would shuffle 32 copies of every count. However, a
subtotal can only double-count a patient along a dimension that varies across that patient's
samples, and few dimensions do. Those dimensions are rolled up per patient, and the rest are rolled
up after aggregating across patients.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cytocohort.functions.sql import exprs, named, over
from cytocohort.plans.analysis.cohorts import IS_MALE
from cytocohort.schema import DAY, LABELS, POPULATIONS

DIMENSIONS = {
    **{name: f"lower({name})" for name in LABELS},
    "sex_group": f"if({IS_MALE}, 'male', 'other')",
}

# Bit flags for encoding a set of dimensions as a bitmask.
_DIMENSION_BITS = {name: 2**index for index, name in enumerate(DIMENSIONS)}


def baseline_cube(wide_df: DataFrame) -> DataFrame:
    """Compute day-0 sample counts, patient counts and mean cell counts per population.

    Rolled-up dimensions are labeled `ALL`.
    """
    partial_cube = (
        _with_subtotals(_aggregate_by_patient(wide_df), "varying")
        .groupBy("patient_id", "varying", *DIMENSIONS)
        .agg(*_sums("samples", "cells"))
        .groupBy("varying", *DIMENSIONS)
        .agg(
            *_sums("samples", "cells"),
            *exprs(
                *(f"count_if(samples_{p} > 0) AS patients_{p}" for p in POPULATIONS)
            ),
        )
    )
    agg_exprs = (
        f"""struct(sum(samples_{p}) AS n_samples, sum(patients_{p}) AS n_patients,
                   try_divide(sum(cells_{p}), sum(samples_{p})) AS avg_count) AS {p}"""
        for p in POPULATIONS
    )
    return (
        _with_subtotals(partial_cube, "~varying")
        .groupBy(*DIMENSIONS)
        .agg(*exprs(*agg_exprs))
        .unpivot(list(DIMENSIONS), list(POPULATIONS), "population", "figures")
        .select(*DIMENSIONS, "population", "figures.*")
        .where("n_samples > 0")
    )


def _aggregate_by_patient(wide_df: DataFrame) -> DataFrame:
    """Aggregate day-0 samples by patient and labels, adding a bitmask of `varying` dimensions."""
    patient_window = over(["patient_id"])
    varying_mask = " + ".join(
        f"if(min({dim}) {patient_window} < max({dim}) {patient_window}, {bit}, 0)"
        for dim, bit in _DIMENSION_BITS.items()
    )
    return (
        wide_df.where(f"{DAY} = 0")
        .groupBy("patient_id", *exprs(*named(DIMENSIONS)))
        .agg(
            *exprs(*(f"count({p}) AS samples_{p}" for p in POPULATIONS)),
            *exprs(*(f"sum(CAST({p} AS double)) AS cells_{p}" for p in POPULATIONS)),
        )
        .selectExpr("*", f"{varying_mask} AS varying")
    )


def _with_subtotals(df: DataFrame, dimension_mask: str) -> DataFrame:
    """Explode each row into one per subset of `dimension_mask`, with that subset set to `ALL`."""
    label_exprs = {
        dim: expr(f"if(left_out & {bit} > 0, 'ALL', {dim})")
        for dim, bit in _DIMENSION_BITS.items()
    }
    return (
        df.selectExpr(
            "*", f"explode(sequence(0, {sum(_DIMENSION_BITS.values())})) AS left_out"
        )
        .where(f"left_out & {dimension_mask} = left_out")
        .withColumns(label_exprs)
    )


def _sums(*metrics: str) -> list[Column]:
    return exprs(
        *(
            f"sum({metric}_{p}) AS {metric}_{p}"
            for metric in metrics
            for p in POPULATIONS
        )
    )
