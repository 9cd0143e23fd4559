"""Session-wide frames of the made-up documents."""

from __future__ import annotations

import pytest

from llm_data import DOC, doc_rows


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(doc_rows(), DOC)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC)
