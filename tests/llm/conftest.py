import pytest

from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="package")
def odd_docs(spark):
    """Return documents from `make_edge_case_rows`, with extra columns to test name collisions."""
    return with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
