"""Treatment response rates and comparisons against placebo."""

from pyspark.sql import DataFrame

from cytocohort.functions.numeric import percent, two_sided_normal_p
from cytocohort.functions.sql import exprs, is_in
from cytocohort.functions.text import normalize_case_columns
from cytocohort.plans.analysis.cohorts import ARMS
from cytocohort.schema import DAY

_IS_PLACEBO = "treatment = 'placebo'"


def compare_response_rates_to_placebo(samples: DataFrame) -> DataFrame:
    """Compute the response rate and Cochran-Mantel-Haenszel test per condition and treatment.

    Each patient counts once, using their latest sample with a response. Each project with patients
    on both the treatment and placebo is a stratum.
    """
    labels = ", ".join(normalize_case_columns("condition", "treatment", "response"))
    arm_counts = (
        samples.where(is_in("lower(response)", ARMS))
        .groupBy("project_id", "patient_id")
        .agg(*exprs(f"max_by(struct({labels}), struct({DAY}, sample)) AS latest"))
        .groupBy("project_id", "latest.condition", "latest.treatment")
        .agg(
            *exprs(
                *(
                    f"count_if(latest.{predicate}) AS {arm}"
                    for arm, predicate in ARMS.items()
                )
            )
        )
    )
    controls = arm_counts.where(_IS_PLACEBO).selectExpr(
        "project_id", "condition", *(f"double({arm}) AS control_{arm}" for arm in ARMS)
    )
    margin_product = "(control_yes + control_no) * (yes + no) * (yes + control_yes) * (no + control_no)"
    return (
        arm_counts.join(controls, ["project_id", "condition"], "left")
        .selectExpr(
            "*", f"if({_IS_PLACEBO}, NULL, yes + no + control_yes + control_no) AS n"
        )
        .groupBy("condition", "treatment")
        .agg(
            *exprs(
                "sum(yes + no) AS n_patients",
                "sum(yes) AS n_responders",
                "count(n) AS n_projects",
                "sum(yes * control_no / n) AS better",
                "sum(no * control_yes / n) AS worse",
                f"sum({margin_product} / (n * n * (n - 1))) AS variance",
            )
        )
        .selectExpr(
            *("condition", "treatment", "n_patients", "n_responders"),
            f"{percent('n_responders', 'n_patients')} AS response_pct",
            "n_projects",
            "try_divide(better, worse) AS odds_ratio",
            f"{two_sided_normal_p('try_divide(better - worse, sqrt(variance))')} AS p_value",
        )
    )
