"""Shared corpus fixtures."""

import pyarrow.parquet as pq
import pytest

from fleetpulse.llm.tables import DOCUMENTS_SCHEMA
from tests.building import make_df


@pytest.fixture(scope="session")
def generated_documents(generated_tables) -> list[dict]:
    return pq.read_table(f"{generated_tables}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_df(spark, DOCUMENTS_SCHEMA, [])
