"""Named queries for store maintenance. They modify a clone, never the source data directory."""

from pyspark.sql import DataFrame, SparkSession

from cytocohort.functions.text import population_position
from cytocohort.operators.false_discovery import significance_column_name
from cytocohort.plans.analysis.cohorts import Study
from cytocohort.runtime.scratch import new_output_location
from cytocohort.schema import POPULATIONS
from cytocohort.sources.deliveries import delivery_path
from cytocohort.sources.results import read_result
from cytocohort.sources.store import Store, clone_store

# The instruments also count regulatory T cells, dendritic cells and granulocytes.
EXTENDED_STUDY = Study(
    populations=(*POPULATIONS, "t_reg", "dendritic", "granulocyte"),
    false_discovery_rate=0.1,
)
