import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, with_colliding_columns


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return with_colliding_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_documents_df(spark, [])
