"""Response prediction from a sample's population shares."""

from itertools import combinations
from math import log

from pyspark.sql import DataFrame

from cytocohort.functions.sql import exprs, literal
from cytocohort.operators.rank_tests import AUC, compute_rank_sums
from cytocohort.operators.rows import create_local_df
from cytocohort.plans.analysis.frames import (
    filter_complete_samples,
    counts_to_percentages,
)
from cytocohort.plans.models.logistic import LogisticSpec, LogisticModel, fit_logistic
from cytocohort.runtime.scratch import materialize
from cytocohort.schema import POPULATIONS

# The shares sum to 100, so a model using all five needs regularization to have a unique solution.
RIDGE_PENALTY = 1.0

BIC_TIE_TOLERANCE = 1e-5

# Split by patient to prevent leakage between the training and test sets.
TRAIN_TEST_SPLIT_EXPR = "if(patient_id % 5 = 0, 'test', 'train')"


def build_labelled_examples(samples: DataFrame) -> DataFrame:
    """Materialize a cohort's complete samples as shares with a 0/1 `label`."""
    columns = ("sample", "patient_id", "project_id", "int(response = 'yes') AS label")
    return materialize(
        counts_to_percentages(filter_complete_samples(samples), *columns)
    )


def log_odds(fit: LogisticModel | None) -> str:
    """Build a SQL expression for the model's log-odds of response; null if `fit` is None."""
    if fit is None:
        return "CAST(NULL AS double)"
    terms = (
        f"{literal(weight)} * {name}" for weight, name in zip(fit.weights, POPULATIONS)
    )
    return f"({literal(fit.intercept)} + {' + '.join(terms)})"


def train(examples: DataFrame) -> LogisticModel | None:
    """Fit a model using all shares to the training split; return None if it lacks an arm."""
    spec = LogisticSpec(
        training_rows=f"{TRAIN_TEST_SPLIT_EXPR} = 'train'", penalty=RIDGE_PENALTY
    )
    return fit_logistic(examples, [spec])[0]


def scores(examples: DataFrame, fit: LogisticModel | None) -> DataFrame:
    """Return each example's `split` and `score`, the predicted probability of response."""
    score_expr = f"1 / (1 + exp(-{log_odds(fit)})) AS score"
    return examples.selectExpr(
        "sample", "patient_id", f"{TRAIN_TEST_SPLIT_EXPR} AS split", "label", score_expr
    )


def roc_auc(predictions: DataFrame, group_col: str, score_col: str) -> DataFrame:
    """Compute the exact ROC `auc` per group; null for groups missing either label."""
    rank_sums = compute_rank_sums(
        predictions, [group_col], score_col, yes="label = 1", no="label = 0"
    )
    return rank_sums.selectExpr(group_col, f"{AUC} AS auc")


def select_features(examples: DataFrame, max_features: int = 3) -> DataFrame:
    """Fit every subset of up to `max_features` shares, and mark the lowest BIC as `selected`."""
    subsets = [
        s
        for size in range(1, max_features + 1)
        for s in combinations(sorted(POPULATIONS), size)
    ]
    n = examples.count()
    metrics = {
        ",".join(features): (
            (fit.log_likelihood, (len(features) + 1) * log(n) - 2 * fit.log_likelihood)
            if fit
            else (None, None)
        )
        for features, fit in zip(
            subsets, fit_logistic(examples, [LogisticSpec(s) for s in subsets])
        )
    }
    bics = {name: bic for name, (_, bic) in metrics.items() if bic is not None}
    # Subsets that fit equally well differ only by solver tolerance; break ties alphabetically.
    best_subset = min(
        (name for name in bics if bics[name] - min(bics.values()) < BIC_TIE_TOLERANCE),
        default=None,
    )
    return create_local_df(
        examples.sparkSession,
        "features string, n bigint, log_likelihood double, bic double, selected boolean",
        ((name, n, *values, name == best_subset) for name, values in metrics.items()),
    )


def cross_validate_by_project(examples: DataFrame, n_folds: int = 5) -> DataFrame:
    """Cross-validate with folds grouped by project; return each fold's sizes, log loss and AUC."""
    examples = examples.selectExpr("*", f"int(pmod(project_id, {n_folds})) AS fold")
    specs = [
        LogisticSpec(training_rows=f"fold <> {k}", penalty=RIDGE_PENALTY)
        for k in range(n_folds)
    ]
    log_odds_by_fold = ", ".join(map(log_odds, fit_logistic(examples, specs)))
    predictions = examples.selectExpr(
        "fold", "label", f"array({log_odds_by_fold})[fold] AS log_odds"
    )

    loss_expr = (
        "greatest(if(label = 1, -log_odds, log_odds), 0) + log1p(exp(-abs(log_odds)))"
    )
    metrics_df = (
        predictions.groupBy("fold")
        .agg(*exprs("count(*) AS n_test", f"avg({loss_expr}) AS log_loss"))
        .join(roc_auc(predictions, "fold", "log_odds"), "fold", "left")
    )
    metrics = dict.fromkeys(range(n_folds), (0, None, None))
    metrics.update((row.fold, row[1:]) for row in metrics_df.collect())
    n = sum(n_test for n_test, _, _ in metrics.values())
    return create_local_df(
        examples.sparkSession,
        "fold int, n_train bigint, n_test bigint, log_loss double, auc double",
        ((fold, n - values[0], *values) for fold, values in metrics.items()),
    )
