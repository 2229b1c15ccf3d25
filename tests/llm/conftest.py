"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from glyphmill.llm.queries import tokenizer_path
from glyphmill.sources.tables import table_path


@pytest.fixture(scope="session")
def column_by_id(data_dir):
    """Provide a function that reads one column of a sample table into a dict keyed by the table's first column."""

    def read_column(table_name, column):
        table = pq.read_table(table_path(data_dir, table_name))
        return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))

    return read_column


@pytest.fixture(scope="session")
def texts(column_by_id):
    return column_by_id("documents", "text")


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())
