"""The command line lists every job entry function and runs one."""

from __future__ import annotations

from millwright.__main__ import main
from tests.conftest import data_dir


def test_run_writes_parquet(spark, scratch_dir, capsys):
    out = f"{scratch_dir.removeprefix('file:')}/cli-out"
    assert main(["run", "machine_previous_state", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["list"]) == 0
    assert "machine_previous_state" in capsys.readouterr().out
