"""Plan checks: no job evaluates Python per row, builds a Cartesian product
or nested-loop join, or numbers rows in a window without partitioning,
except over tables whose size is fixed or already limited."""

import contextlib
import inspect
import io

import pytest

from carespan import jobs
from conftest import scale_dir

# Jobs whose only unpartitioned window runs over a fixed-size table (the
# facility list) or over the already-limited top rows.
GLOBAL_WINDOW_OK = {"location_directory", "top_history_patients"}
# Jobs that run Python by design: the footer check at ingest and the per-key
# state of the social stream.
PYTHON_OK = {"source_ingest", "social_history_stream"}
SKIP = {"social_history_stream", "booking_counts_stream"}

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in SKIP)


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS)
def test_plan_shape(spark, job):
    plan = physical_plan(getattr(jobs, job)(spark, scale_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if job not in PYTHON_OK:
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonMapInArrow" not in plan
    if job not in GLOBAL_WINDOW_OK:
        for line in plan.splitlines():
            if line.strip().lstrip("+- :").startswith("Window ["):
                # A partitioned window prints its functions, partition keys
                # and order as three bracketed lists; an unpartitioned one two.
                assert line.count("], [") == 2, line


def test_plan_check_sees_unpartitioned_windows(spark):
    plan = physical_plan(jobs.location_directory(spark, scale_dir("sf0.001")))
    windows = [line for line in plan.splitlines() if line.strip().lstrip("+- :").startswith("Window [")]
    assert windows and all(line.count("], [") == 1 for line in windows)
