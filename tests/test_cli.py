"""The command-line runner."""

from __future__ import annotations

import pytest

from millwright.__main__ import find_job, main
from tests.conftest import data_root


def test_runs_a_job_and_writes_parquet(spark, tmp_path):
    out = tmp_path / "alerts"
    main(["maintenance_alerts", "--root", data_root("sf0.01"), "--as-of", "2025-03-17 06:00:00",
          "--days", "7", "--out", str(out)])
    stored = spark.read.parquet(str(out))
    assert stored.columns[:2] == ["machine_id", "alert_level"] and stored.count() > 0


def test_unknown_job_and_bad_options():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        main(["state_counts", "--root", "x", "--dangling"])
