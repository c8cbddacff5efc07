-- The ten patients with the most live, non-blank problem-list entries.
WITH c AS (
    SELECT patientId, count(*) AS historyCount FROM problemlist
    WHERE coalesce(deleteFlag, 0) = 0 AND trim(coalesce(condition, '')) <> ''
    GROUP BY patientId
)
SELECT CAST(row_number() OVER (ORDER BY historyCount DESC, patientId) AS INTEGER) AS rank, patientId, historyCount
FROM c ORDER BY historyCount DESC, patientId LIMIT 10
