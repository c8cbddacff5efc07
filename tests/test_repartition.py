"""Results do not depend on how the input is partitioned: every table is
shuffled into a different number of partitions and the jobs must return the
same rows (ordinals included, except where ties are open)."""

import pytest

from carespan.plans import encounters, problems, scheduling, social
from carespan.sources.schemas import SOURCE_SCHEMAS
from carespan.sources.tables import Tables
from conftest import scale_dir


def tables(spark, parts=None):
    location = scale_dir("odd")
    if parts is None:
        return Tables(spark, location)
    base = Tables(spark, location)
    return Tables(spark, location, {n: base.get(n).repartition(parts) for n in SOURCE_SCHEMAS})


CASES = {
    "social_history": lambda s, t: social.social_history(t.social, t.enc, t.itemdict),
    "slot_availability": lambda s, t: scheduling.slot_availability(
        scheduling.expand_schedule(s, t.workinghourssets, t.workhours, t.visittyperules),
        scheduling.booking_groups(t.enc), t.doctors, t.edi_facilities),
    "latest_encounter_per_patient": lambda s, t: encounters.latest_encounter_per_patient(t.patients, t.enc),
    "medical_history": lambda s, t: problems.medical_history(t.problemlist, t.itemdict).drop("ordinal"),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_same_rows_under_repartitioning(spark, case):
    build = CASES[case]
    plain = build(spark, tables(spark))
    shuffled = build(spark, tables(spark, 7))
    assert plain.count() == shuffled.count()
    assert plain.exceptAll(shuffled).count() == 0
