"""The rule comparison's changed-row counts equal a brute-force count in
plain Python over the same rows."""

import os

import pyarrow.parquet as pq

from carespan import jobs
from carespan.functions.codes import ETHNICITY_LABELS
from conftest import scale_dir


def test_changed_counts_match_brute_force(spark):
    location = scale_dir("odd")
    patients = pq.read_table(os.path.join(location, "patients.parquet")).to_pylist()
    users = {u["uid"]: u for u in pq.read_table(os.path.join(location, "users.parquet")).to_pylist()}

    def exact(code):
        return ETHNICITY_LABELS.get(code, code) if code is not None else None

    def folded(code):
        if code is None:
            return None
        for k, v in ETHNICITY_LABELS.items():
            if code.rstrip(" ").lower() == k.lower():
                return v
        return code

    def translator(p):
        current = 0 if p["bTranslator"] is None else p["bTranslator"]
        return current != p["bTranslator"]

    def location_changed(p):
        current = p["pmcId"] or 0
        psl = (users.get(p["pid"]) or {}).get("primaryservicelocation") or 0
        proposed = psl if current == 0 and psl != 0 else current
        return proposed != current

    want = {
        "ethnicity": sum(exact(p["ethnicity"]) != folded(p["ethnicity"]) for p in patients),
        "needsTranslator": sum(translator(p) for p in patients),
        "primaryServiceLocation": sum(location_changed(p) for p in patients),
    }
    got = {r.field: r.changedRows for r in jobs.rule_comparison(spark, location).collect()}
    assert {k: got[k] for k in want} == want
    assert all(r.rows == len(patients) for r in jobs.rule_comparison(spark, location).collect())
