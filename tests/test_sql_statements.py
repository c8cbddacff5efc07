"""Every job that has a plain-SQL statement of its result returns the same rows, on
the regular tables and on the small set with NULLs, repeated rows and
repeated keys."""

import pytest

from carespan import jobs, record_jobs
from carespan.plans.sql_statements import jobs_with_sql, sql_statement
from conftest import assert_same_rows, duck, scale_dir

LOCATIONS = ["sf0.01", "odd"]

# Jobs whose ordinal is open among rows tied on the documented order keys:
# rows are compared without it and the ordinal is checked to number each
# patient's rows 1..n.
OPEN_ORDINAL = {"problem_lists", "medical_history"}


@pytest.fixture(scope="module")
def connections():
    return {name: duck(scale_dir(name)) for name in LOCATIONS}


@pytest.mark.parametrize("location", LOCATIONS)
@pytest.mark.parametrize("job", jobs_with_sql())
def test_job_matches_its_sql(spark, connections, location, job):
    module = jobs if hasattr(jobs, job) else record_jobs
    df = getattr(module, job)(spark, scale_dir(location))
    if job in OPEN_ORDINAL:
        assert_same_rows(df, connections[location], sql_statement(job), ignore=("ordinal",))
        per_patient = {}
        for row in df.select("patientId", "ordinal").collect():
            per_patient.setdefault(row.patientId, []).append(row.ordinal)
        assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_patient.values())
    else:
        assert_same_rows(df, connections[location], sql_statement(job))
