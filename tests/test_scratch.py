"""Tests for scratch workspaces in the shared directory."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from houselights.scratch import ScratchWorkspace, materialize
from tests.support import rows


def test_workspace_cleans_up_only_its_own_tables_on_failure(spark):
    with pytest.raises(InterruptedError), ScratchWorkspace(spark, "test") as workspace:
        scratch_df = workspace.store(spark.range(3))
        files = [Path(urlparse(file).path) for file in scratch_df.inputFiles()]
        result = materialize(scratch_df)
        assert all(file.exists() for file in files)
        raise InterruptedError
    assert files and not any(file.exists() for file in files)
    assert rows(result) == [(0,), (1,), (2,)]
