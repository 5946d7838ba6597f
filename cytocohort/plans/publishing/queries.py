"""Named queries for publishing. They write to new locations in the shared folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cytocohort.functions.sql import literal
from cytocohort.operators.rows import union_all
from cytocohort.plans.analysis.frames import get_wide_samples
from cytocohort.runtime.scratch import new_output_location
from cytocohort.sources.deliveries import delivery_path
from cytocohort.sources.results import SUBSET_PREFIX, read_result
from cytocohort.sources.store import open_store
from cytocohort.sources.versions import Version
