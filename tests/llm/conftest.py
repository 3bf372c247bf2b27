from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tallyband.llm.vocabularies import Vocabulary, fertility_vocabularies
from tests.llm.texts import DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def documents(table: Callable[..., DataFrame]) -> Callable[[list[tuple]], DataFrame]:
    """Build a documents DataFrame coalesced to two partitions."""
    return lambda rows: table(DOCUMENTS_SCHEMA, *rows).coalesce(2)


@pytest.fixture(scope="session")
def vocabularies() -> list[Vocabulary]:
    return fertility_vocabularies()
