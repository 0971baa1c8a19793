import pytest

from tests.llm.made_up import make_documents_df


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])
