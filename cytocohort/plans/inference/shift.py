"""The Hodges-Lehmann shift: the median difference over all (responder, non-responder) pairs.

Shares are binned on a fine grid to avoid a cross join. The pairs at or below a candidate difference
are counted with one running sum over the responder grid and the non-responder grid shifted by that
difference. Each pass evaluates many candidates and narrows the search range around the median.
"""

from dataclasses import dataclass
from math import ceil, floor

from pyspark.sql import DataFrame

from cytocohort.functions.numeric import exact_product
from cytocohort.functions.sql import array_of, exprs, literal
from cytocohort.operators.distributions import count_values
from cytocohort.operators.rows import create_local_df
from cytocohort.operators.running import add_running_totals
from cytocohort.plans.analysis.cohorts import ARMS
from cytocohort.plans.analysis.frames import compute_shares
from cytocohort.runtime.scratch import materialize, releasing
from cytocohort.schema import POPULATIONS

# Grid steps per percentage point. The difference of two binned shares is accurate to one step.
GRID_SCALE = 128
CANDIDATES_PER_PASS = 48


@dataclass
class _RankSearch:
    """Inclusive search bounds, in grid steps, for the pairwise difference at a given rank."""

    population: str
    rank: int
    low: int
    high: int

    def candidates(self) -> set[int]:
        """Return evenly spaced candidate differences, or an empty set once the bounds converge."""
        width = self.high - self.low
        n_intervals = CANDIDATES_PER_PASS + 1
        return {self.low + width * i // n_intervals for i in range(1, n_intervals)} - {
            self.high
        }

    def narrow(self, difference: int, cumulative_pairs: int) -> None:
        """Update the bounds given the number of pairs at or below `difference`."""
        if cumulative_pairs >= self.rank:
            self.high = min(self.high, difference)
        else:
            self.low = max(self.low, difference + 1)


@releasing()
def median_differences(samples: DataFrame) -> DataFrame:
    """Return each population's arm sizes and `shift_pct`, accurate to 1 / `GRID_SCALE`."""
    binned_shares = compute_shares(samples, "response").selectExpr(
        "*", f"rint(percentage * {GRID_SCALE}) AS step"
    )
    grid = materialize(count_values(binned_shares, ["population"], "step", ARMS))
    moments = {
        row.population: row for row in _compute_difference_moments(grid).collect()
    }

    # The median lies within one standard deviation of the mean.
    searches = [
        _RankSearch(
            name,
            rank,
            floor(row.mean - row.spread) - 1,
            ceil(row.mean + row.spread) + 1,
        )
        for name, row in moments.items()
        if (n_pairs := row.n_yes * row.n_no)
        for rank in ((n_pairs + 1) // 2, n_pairs // 2 + 1)
    ]
    while active_searches := [
        search for search in searches if search.low < search.high
    ]:
        for population, difference, n_pairs in _count_pairs_at_or_below(
            grid, active_searches
        ).collect():
            for search in active_searches:
                if search.population == population:
                    search.narrow(difference, int(n_pairs))

    def build_result_row(name: str) -> tuple:
        middle_values = [search.low for search in searches if search.population == name]
        arm_sizes = (
            (moments[name].n_yes, moments[name].n_no) if name in moments else (0, 0)
        )
        return (
            name,
            *arm_sizes,
            sum(middle_values) / 2 / GRID_SCALE if middle_values else None,
        )

    schema = "population string, n_responders bigint, n_non_responders bigint, shift_pct double"
    return create_local_df(
        samples.sparkSession, schema, map(build_result_row, POPULATIONS)
    )


def _compute_difference_moments(grid: DataFrame) -> DataFrame:
    """Compute arm sizes and the mean and standard deviation of pairwise differences per population."""
    mean = {arm: f"try_divide(sum({arm} * step), sum({arm}))" for arm in ARMS}
    variance = " + ".join(
        f"try_divide(sum({arm} * step * step), sum({arm})) - pow({mean[arm]}, 2)"
        for arm in ARMS
    )
    return grid.groupBy("population").agg(
        *exprs(
            "sum(yes) AS n_yes",
            "sum(no) AS n_no",
            f"{mean['yes']} - {mean['no']} AS mean",
            f"sqrt(greatest({variance}, 0)) AS spread",
        )
    )


def _count_pairs_at_or_below(grid: DataFrame, searches: list[_RankSearch]) -> DataFrame:
    """Count the pairs at or below each candidate difference, per population."""
    candidates: dict[str, set[int]] = {}
    for search in searches:
        candidates.setdefault(search.population, set()).update(search.candidates())
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {array_of(sorted(steps))}"
        for name, steps in candidates.items()
    )
    shifted_non_responders = (
        grid.where("no > 0")
        .selectExpr("*", f"explode(CASE population {when_clauses} END) AS difference")
        .selectExpr(
            "population", "step + difference AS at", "difference", "0L AS yes", "no"
        )
    )
    # Null differences sort first, so each running total includes responders tied at the same step.
    responders = grid.where("yes > 0").selectExpr(
        "population", "step", "NULL", "yes", "0L"
    )
    return (
        add_running_totals(
            shifted_non_responders.union(responders),
            ["population"],
            ["at", "difference"],
            ["yes"],
        )
        .where("no > 0")
        .groupBy("population", "difference")
        .agg(*exprs(f"sum({exact_product('no', 'yes_so_far')})"))
    )
