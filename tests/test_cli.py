"""The command line lists jobs and writes a job's result."""

import tempfile

from carespan.__main__ import find_jobs, main
from conftest import scale_dir


def test_list_and_run(spark, capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert "slot_availability" in listed and listed == sorted(find_jobs())
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/locations"
    assert main(["location_directory", "--tables", scale_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0 and "address" in written.columns
    docs = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/docs"
    assert main(["social_history_export", "--tables", scale_dir("sf0.001"), "--out", docs]) == 0
    assert spark.read.text(docs).count() > 0
