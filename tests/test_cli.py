"""The command line lists the jobs and runs one, writing its result."""

from __future__ import annotations

import pytest

from smogline.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"history_transform", "snapshot_transform", "run_health", "location_freshness"} <= set(listed)


def test_runs_a_job_and_writes_it(spark, sf0001, tmp_path):
    out = str(tmp_path / "health")
    assert main(["run_health", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
