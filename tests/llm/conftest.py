"""Fixtures that make small inputs take the same code paths as large ones."""

from __future__ import annotations

import pytest

from ridelens.llm import frames, words
from ridelens.operators import graph, matching

_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable broadcasts, force multi-task execution and split each task's input into many small batches."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(matching, "MAX_BROADCAST_KEYS", -1)
    monkeypatch.setattr(graph, "LINKS_PER_TASK", 4)
    monkeypatch.setattr(words, "BYTES_AT_A_TIME", 2000)
    spark.conf.set(_ARROW_BATCH_SIZE_KEY, "17")
    yield
    spark.conf.unset(_ARROW_BATCH_SIZE_KEY)
