from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.llm import corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    return corpus.write_tables(
        tmp_path_factory.mktemp("awkward-corpus"), corpus.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpus.write_tables(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["small_site", "awkward_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    """Parametrize a test over the standard, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def docs_of(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame from tuples of `corpus.make_document` arguments."""
    return lambda rows: spark.createDataFrame(
        corpus.table("documents", [corpus.make_document(*row) for row in rows])
    )
