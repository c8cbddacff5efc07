import json

from carespan import jobs


def test_export_documents_hold_history_in_order(spark, sf001):
    history = {(r.patientId, r.ordinal): r for r in jobs.social_history(spark, sf001).collect()}
    docs = jobs.social_history_export(spark, sf001).collect()
    assert docs
    assert len(docs) == len({p for p, _ in history})
    for row in docs:
        doc = json.loads(row.document)
        assert set(doc) == {"patientId", "socials"}
        assert doc["patientId"] == row.patientId
        want = [history[(row.patientId, i + 1)] for i in range(len(doc["socials"]))]
        assert doc["socials"] == [{"socialName": w.socialName, "socialValue": w.socialValue} for w in want]
