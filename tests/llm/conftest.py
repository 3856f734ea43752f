import pytest

from ordermill.llm import joins
from tests.llm.corpora import SCHEMA


@pytest.fixture
def corpus(tables):
    return lambda rows: tables.of(rows, SCHEMA)


@pytest.fixture
def without_broadcasts(as_on_large_data, monkeypatch):
    """Treat every table of unbounded size as too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
