import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from ledgerloom.llm.vocabulary import resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_DOCS, documents


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Return edge cases: null, blank and very long texts, duplicates, null and extreme ids, and clashing column names."""
    return documents(spark, EDGE_CASE_DOCS)


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return resolve_vocabulary_path(WORD_VOCABULARY)


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return resolve_vocabulary_path(BYTE_VOCABULARY)
