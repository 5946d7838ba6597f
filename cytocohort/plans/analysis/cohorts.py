"""Cohort and study definitions that select the samples for an analysis."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cytocohort.errors import CytocohortError
from cytocohort.functions.sql import all_of, is_in
from cytocohort.functions.text import normalize_case
from cytocohort.operators.false_discovery import FALSE_DISCOVERY_RATE
from cytocohort.schema import DAY, POPULATIONS, SHEET_COLUMNS

MALE = ("m", "male")
IS_MALE = is_in("lower(sex)", MALE)

# Predicates for the two comparison arms. They expect `response` to be lowercase.
ARMS = {"yes": "response = 'yes'", "no": "response = 'no'"}

# Sample types reported at baseline: isolated mononuclear cells and whole blood.
BASELINE_TYPES = ("PBMC", "WB")

_DAY_0 = {DAY: [0]}

# Population names become wide-format columns, so they must not collide with the other sample
# sheet columns or the names below.
_POPULATION_NAME = re.compile("[a-z][a-z0-9_]*")
_RESERVED_NAMES = (set(SHEET_COLUMNS) - set(POPULATIONS)) | {
    "count",
    "patient_id",
    "percentage",
    "population",
    "position",
    "project_id",
    "readings",
    "sample_id",
    "sample_no",
    "subset",
    "total_count",
}


@dataclass(frozen=True)
class Cohort:
    """A filter of allowed values per column. Strings match case-insensitively, without trimming."""

    name: str
    criteria: Mapping[str, Sequence[str | int]]

    def where(self, **criteria: Sequence[str | int]) -> "Cohort":
        """Return a copy with criteria added or replaced, e.g. `where(treatment=["placebo"])`."""
        return Cohort(self.name, {**self.criteria, **criteria})

    def conditions(self) -> dict[str, str]:
        """Return the SQL predicate for each column."""
        return {
            column: _matches(column, values) for column, values in self.criteria.items()
        }

    def condition(self) -> str:
        """Return a single SQL predicate that requires all criteria."""
        return all_of(self.conditions().values())

    def members(self, samples: DataFrame) -> DataFrame:
        """Filter to the samples that meet all criteria."""
        return samples.where(self.condition())


def _matches(column: str, values: Sequence[str | int]) -> str:
    if not all(isinstance(value, str) for value in values):
        return is_in(column, values)
    convert_case = str.upper if column == "sample_type" else str.lower
    return is_in(normalize_case(column), map(convert_case, values))


@dataclass(frozen=True)
class Study:
    """A trial's analysis parameters and the three standard cohorts derived from them.

    The arms are compared for each of `populations`, which may be a subset of the store's panel.
    The tests are adjusted together to control the given false discovery rate. Percentages are
    always relative to all counted cells.
    """

    condition: str = "melanoma"
    treatment: str = "miraclib"
    populations: Sequence[str] = POPULATIONS
    false_discovery_rate: float = FALSE_DISCOVERY_RATE

    def __post_init__(self) -> None:
        if not self.populations or len(set(self.populations)) < len(self.populations):
            raise CytocohortError("List at least one population, and none twice")
        for name in self.populations:
            if name in _RESERVED_NAMES or not _POPULATION_NAME.fullmatch(name):
                raise CytocohortError(
                    f"{name!r} can't be the name of a population's column"
                )
        if not 0 < self.false_discovery_rate < 1:
            raise CytocohortError("The false-discovery rate must lie between 0 and 1")

    @property
    def response(self) -> Cohort:
        """PBMC samples from treated patients with a known response, at any time point."""
        return self._treated("response").where(
            sample_type=["PBMC"], response=list(ARMS)
        )

    @property
    def baseline(self) -> Cohort:
        """Day-0 blood samples from treated patients, regardless of response."""
        return self._treated("baseline").where(sample_type=BASELINE_TYPES, **_DAY_0)

    @property
    def headline(self) -> Cohort:
        """Day-0 PBMC samples from male responders, regardless of treatment."""
        condition_cohort = Cohort("headline", {"condition": [self.condition]})
        return condition_cohort.where(
            sample_type=["PBMC"], response=["yes"], **_DAY_0, sex=MALE
        )

    @property
    def cohorts(self) -> tuple[Cohort, ...]:
        """The response, baseline and headline cohorts."""
        return self.response, self.baseline, self.headline

    def _treated(self, name: str) -> Cohort:
        return Cohort(
            name, {"condition": [self.condition], "treatment": [self.treatment]}
        )


STANDARD_STUDY = Study()
STANDARD_COHORTS = RESPONSE, BASELINE, HEADLINE = STANDARD_STUDY.cohorts

# Pretreatment samples of the response cohort, which can be used to predict response.
PRETREATMENT = RESPONSE.where(**_DAY_0)
