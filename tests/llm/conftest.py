import os

import pytest

from rxweave.runtime import materialize
from tests.llm.samples import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return materialize(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return materialize(odd_docs.filter("false"))


@pytest.fixture(scope="session")
def small_data(datasets):
    return os.path.join(datasets, "sf0.001")
