"""Fixtures for the training-data operator tests."""

from __future__ import annotations

import pytest

from shelfgraph.llm import jaccard, language_model, repeats, tasks


@pytest.fixture
def many_blocks(strained, monkeypatch):
    """Lower the size limits so a small corpus splits into many blocks, ranges, shards and tiles."""
    monkeypatch.setattr(tasks, "BLOCK_BYTES", 12_000)
    monkeypatch.setattr(repeats, "RANGE_RECORDS", 2_000)
    monkeypatch.setattr(language_model, "SHARD_TEXT_BYTES", 15_000)
    monkeypatch.setattr(jaccard, "PART_SETS", 6)
