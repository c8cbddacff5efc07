-- Child rows lost to a missing or deleted parent.
WITH checks(relation, reason) AS (VALUES
    ('social.encounterID->enc', 'missing'), ('social.encounterID->enc', 'deleted'),
    ('problemlist.patientId->patients', 'missing'), ('insurancedetail.pid->patients', 'missing'),
    ('enc.patientID->patients', 'missing')
), found AS (
    SELECT 'social.encounterID->enc' AS relation,
           CASE WHEN e.encounterID IS NULL THEN 'missing' ELSE 'deleted' END AS reason, s.encounterID AS k
    FROM social s LEFT JOIN enc e ON e.encounterID = s.encounterID
    WHERE s.encounterID IS NOT NULL AND s.encounterID <> 0
      AND (e.encounterID IS NULL OR coalesce(e.deleteFlag, 0) <> 0)
    UNION ALL
    SELECT 'problemlist.patientId->patients', 'missing', patientId FROM problemlist
    WHERE patientId IS NOT NULL AND patientId <> 0 AND patientId NOT IN (SELECT pid FROM patients)
    UNION ALL
    SELECT 'insurancedetail.pid->patients', 'missing', pid FROM insurancedetail
    WHERE pid IS NOT NULL AND pid <> 0 AND pid NOT IN (SELECT pid FROM patients)
    UNION ALL
    SELECT 'enc.patientID->patients', 'missing', patientID FROM enc
    WHERE patientID IS NOT NULL AND patientID <> 0 AND patientID NOT IN (SELECT pid FROM patients)
)
SELECT c.relation, c.reason, count(f.k) AS childRows, count(DISTINCT f.k) AS distinctKeys
FROM checks c LEFT JOIN found f ON f.relation = c.relation AND f.reason = c.reason
GROUP BY c.relation, c.reason
