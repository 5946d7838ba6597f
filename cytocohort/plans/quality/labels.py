"""Detect spelling variants of the labels used in cohort filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytocohort.functions.sql import any_of, literal, is_in
from cytocohort.functions.text import strip_whitespace
from cytocohort.plans.analysis.cohorts import STANDARD_COHORTS, Cohort
from cytocohort.schema import LABELS
from cytocohort.sources.store import Store


def find_label_variants(
    store: Store, cohorts: Sequence[Cohort] = STANDARD_COHORTS
) -> DataFrame:
    """List label and sex values, flagging those excluded from a cohort only by untrimmed whitespace."""
    cohort_predicate = any_of(
        f"column_name = {literal(column)} AND {is_in('canonical', map(str.lower, values))}"
        for cohort in cohorts
        for column, values in cohort.criteria.items()
        if column in (*LABELS, "sex")
    )
    return (
        store.samples.unpivot([], list(LABELS), "column_name", "value")
        .union(store.patients.selectExpr("'sex'", "sex"))
        .where("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(expr("count(*) AS n_rows"))
        .selectExpr(
            "column_name",
            "value",
            f"lower({strip_whitespace('value')}) AS canonical",
            "n_rows",
        )
        .selectExpr(
            "*",
            f"{strip_whitespace('value')} <> value AND ({cohort_predicate}) AS lost_by_padding",
        )
    )
