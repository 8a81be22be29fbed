"""Where results go when a session may not write to the shared workspace."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tabflow.plans.exploration import materialize_passengers
from tabflow.session import WORKSPACE_KEY, workspace, workspace_path


def test_results_are_stored_beside_a_closed_workspace(spark, odd_dir):
    other = spark.newSession()
    other.conf.unset(WORKSPACE_KEY)
    closed = Path(workspace(other).removeprefix("file:"))
    os.makedirs(closed.parent, exist_ok=True)
    closed.touch()  # A file in its place keeps everyone from writing there, whatever their rights.
    with pytest.warns(UserWarning, match="can't be written to"):
        kept = materialize_passengers(other, odd_dir)
    table = other.read.parquet(f"{odd_dir}/passengers.parquet")
    assert kept.exceptAll(table).count() == 0 and kept.count() == table.count()
    assert workspace_path(other, "tables") == f"{other.sparkContext.getCheckpointDir()}/tabflow/tables"
    assert workspace_path(spark, "tables") == f"{spark.conf.get(WORKSPACE_KEY)}/tables"


def test_the_workspace_is_found_when_the_working_folder_is_deleted(spark, tmp_path, monkeypatch):
    other = spark.newSession()
    other.conf.unset(WORKSPACE_KEY)
    expected = workspace(other)
    monkeypatch.chdir(tmp_path)
    tmp_path.rmdir()
    assert workspace(other) == expected
