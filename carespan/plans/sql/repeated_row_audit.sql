-- Exact repeated rows in the social and problem-list tables.
WITH s AS (SELECT count(*) AS n FROM social GROUP BY encounterID, itemID, propID, displayIndex, value),
     p AS (SELECT count(*) AS n FROM problemlist GROUP BY patientId, asmtId, encounterId, userid, deleteFlag, displayIndex, SlNo, inactiveFlag, newlyadded, condition, notes, ProblemType, AddedDate, onsetdate, logdate, WUStatus, specify, Risk, resolvedon)
SELECT 'social' AS tableName, sum(n)::BIGINT AS "rows", count(*) AS distinctRows,
       count(*) FILTER (WHERE n > 1) AS repeatedGroups, (sum(n) - count(*))::BIGINT AS surplusRows FROM s
UNION ALL
SELECT 'problemlist', sum(n)::BIGINT, count(*), count(*) FILTER (WHERE n > 1), (sum(n) - count(*))::BIGINT FROM p
