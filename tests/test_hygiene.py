"""Library code takes every path as an argument and never keeps lineage only on executor-local storage."""

from __future__ import annotations

import pathlib

import loopwise

ROOT = pathlib.Path(loopwise.__file__).parent


def _sources():
    return [(p, p.read_text()) for p in ROOT.rglob("*.py")]


def test_no_fixed_data_folders():
    for path, text in _sources():
        assert "/root/" not in text and "testdata" not in text, path


def test_no_local_checkpoints():
    for path, text in _sources():
        assert "localCheckpoint" not in text, path
