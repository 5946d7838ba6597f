"""Audit history of cell counts, with a validity period for each version (SCD Type 2)."""

from pyspark.sql import DataFrame

from cytocohort.operators.joins import lookup_join
from cytocohort.operators.numbering import number_rows
from cytocohort.operators.rows import first_per_key
from cytocohort.operators.running import add_running_totals
from cytocohort.plans.maintenance.recounts import is_usable
from cytocohort.runtime.scratch import materialize
from cytocohort.sources.store import Store

_KEY = ["sample_id", "population"]


def build_count_history(store: Store, feed: DataFrame) -> DataFrame:
    """Build a `version` and validity period for each stored count and each reading that changes it.

    Adjacent rows are matched by self-joins on their sequence numbers, since a window would put all
    readings of a control sample into one task.
    """
    valid_readings = feed.where(is_usable(store.panel))
    matched_readings = lookup_join(
        valid_readings, store.samples, ["sample_id"], "semi", spread_by="reading_id"
    ).selectExpr(*_KEY, "count", "reading_id", "measured_at AS valid_from")
    readings = first_per_key(
        matched_readings, [*_KEY, "valid_from"], "-reading_id"
    ).drop("n_rows")
    stored_counts = store.cell_counts.select(*_KEY, "count")
    numbered_counts = number_rows(
        readings.unionByName(stored_counts, allowMissingColumns=True),
        [*_KEY, "valid_from"],
        "place",
    )
    previous_counts = numbered_counts.selectExpr("place + 1 AS place", *_KEY, "count")
    changes = numbered_counts.join(
        previous_counts, previous_counts.columns, "anti"
    ).selectExpr("*", "1L AS changes")
    versions = materialize(
        add_running_totals(changes, _KEY, ["place"], ["changes"]).selectExpr(
            *_KEY, "changes_so_far AS version", "count", "reading_id", "valid_from"
        )
    )
    next_versions = versions.selectExpr(
        *_KEY, "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(next_versions, [*_KEY, "version"], "left")
