"""Patient documents agree with the flat jobs they are assembled from."""

import json

from carespan import jobs
from conftest import scale_dir


def test_documents_agree_with_component_jobs(spark):
    location = scale_dir("odd")
    docs = {r.patientId: json.loads(r.document) for r in jobs.patient_documents(spark, location).collect()}
    patients = spark.read.parquet(f"{location}/patients.parquet")
    assert len(docs) == patients.count()
    parties = {r.patientId: r.responsibleParty.asDict() for r in
               jobs.patient_guarantor_objects(spark, location).collect()}
    policies = {r.patientId: r.insurances for r in jobs.patient_policy_arrays(spark, location).collect()}
    labels = {r.patientId: r.ethnicity for r in jobs.ethnicity_labels(spark, location).collect()}
    births = {r.uid: r.dobUs for r in jobs.dob_normalization(spark, location).collect()}
    for pid, doc in docs.items():
        party = {k: v for k, v in parties[pid].items() if v is not None}
        assert doc["responsibleParty"] == party
        want = [p.ptInsId for p in policies[pid]] if policies[pid] else None
        got = [p["ptInsId"] for p in doc["insurances"]] if "insurances" in doc else None
        assert got == want
        assert doc.get("ethnicity") == labels[pid]
        assert doc.get("birthDate") == births.get(pid)
        assert doc["preferences"]["contacttypeoptions"] == []
