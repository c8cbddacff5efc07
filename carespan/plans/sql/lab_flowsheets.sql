WITH orders AS (
    SELECT l.ReportId, l.EncounterId, l.collDate FROM (SELECT labdata AS l FROM order_records WHERE labdata IS NOT NULL)
    WHERE coalesce(l.deleteFlag, 0) = 0
), details AS (
    SELECT d.ReportId, d.PropId, d."Value" AS value, coalesce(d.flag, '') AS flag
    FROM (SELECT labdatadetail AS d FROM order_records WHERE labdatadetail IS NOT NULL)
    WHERE trim(d."Value", ' ') <> ''
), results AS (
    SELECT e.patientID AS patientId, d.PropId AS testId, d.ReportId AS reportId, d.value, d.flag,
           CASE WHEN o.collDate >= TIMESTAMP '2000-01-01' THEN o.collDate ELSE e.date END::DATE AS date
    FROM details AS d JOIN orders AS o USING (ReportId) JOIN enc AS e ON e.encounterID = o.EncounterId
    WHERE coalesce(e.deleteFlag, 0) = 0 AND e.patientID <> 0
)
SELECT r.patientId, r.testId, coalesce(any_value(i.itemName), '') AS testName,
       list({'date': r.date, 'reportId': r.reportId, 'value': r.value, 'flag': r.flag}
            ORDER BY r.date NULLS FIRST, r.reportId, r.value, r.flag) AS results
FROM results AS r LEFT JOIN itemdict AS i ON i.itemID = r.testId
GROUP BY r.patientId, r.testId
