-- Row, NULL-key and repeated-key counts per source table.
SELECT 'users' AS tableName, count(*) AS "rows", count(*) FILTER (WHERE uid IS NULL) AS nullFirstColumn,
       count(*) FILTER (WHERE uid IN (SELECT uid FROM users WHERE uid IS NOT NULL GROUP BY uid HAVING count(*) > 1)) AS duplicateFirstColumn
FROM users
UNION ALL
SELECT 'patients' AS tableName, count(*) AS "rows", count(*) FILTER (WHERE pid IS NULL) AS nullFirstColumn,
       count(*) FILTER (WHERE pid IN (SELECT pid FROM patients WHERE pid IS NOT NULL GROUP BY pid HAVING count(*) > 1)) AS duplicateFirstColumn
FROM patients
UNION ALL
SELECT 'doctors' AS tableName, count(*) AS "rows", count(*) FILTER (WHERE doctorID IS NULL) AS nullFirstColumn,
       count(*) FILTER (WHERE doctorID IN (SELECT doctorID FROM doctors WHERE doctorID IS NOT NULL GROUP BY doctorID HAVING count(*) > 1)) AS duplicateFirstColumn
FROM doctors
UNION ALL
SELECT 'edi_facilities' AS tableName, count(*) AS "rows", count(*) FILTER (WHERE Id IS NULL) AS nullFirstColumn,
       count(*) FILTER (WHERE Id IN (SELECT Id FROM edi_facilities WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) > 1)) AS duplicateFirstColumn
FROM edi_facilities
UNION ALL
SELECT 'enc' AS tableName, count(*) AS "rows", count(*) FILTER (WHERE encounterID IS NULL) AS nullFirstColumn,
       count(*) FILTER (WHERE encounterID IN (SELECT encounterID FROM enc WHERE encounterID IS NOT NULL GROUP BY encounterID HAVING count(*) > 1)) AS duplicateFirstColumn
FROM enc
UNION ALL
SELECT 'insurancedetail' AS tableName, count(*) AS "rows", count(*) FILTER (WHERE Id IS NULL) AS nullFirstColumn,
       count(*) FILTER (WHERE Id IN (SELECT Id FROM insurancedetail WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) > 1)) AS duplicateFirstColumn
FROM insurancedetail
UNION ALL
SELECT 'itemdict' AS tableName, count(*) AS "rows", count(*) FILTER (WHERE itemID IS NULL) AS nullFirstColumn,
       count(*) FILTER (WHERE itemID IN (SELECT itemID FROM itemdict WHERE itemID IS NOT NULL GROUP BY itemID HAVING count(*) > 1)) AS duplicateFirstColumn
FROM itemdict
UNION ALL
SELECT 'social' AS tableName, count(*) AS "rows", count(*) FILTER (WHERE encounterID IS NULL) AS nullFirstColumn,
       count(*) FILTER (WHERE encounterID IN (SELECT encounterID FROM social WHERE encounterID IS NOT NULL GROUP BY encounterID HAVING count(*) > 1)) AS duplicateFirstColumn
FROM social
UNION ALL
SELECT 'problemlist' AS tableName, count(*) AS "rows", count(*) FILTER (WHERE patientId IS NULL) AS nullFirstColumn,
       count(*) FILTER (WHERE patientId IN (SELECT patientId FROM problemlist WHERE patientId IS NOT NULL GROUP BY patientId HAVING count(*) > 1)) AS duplicateFirstColumn
FROM problemlist
UNION ALL
SELECT 'workinghourssets' AS tableName, count(*) AS "rows", count(*) FILTER (WHERE SetId IS NULL) AS nullFirstColumn,
       count(*) FILTER (WHERE SetId IN (SELECT SetId FROM workinghourssets WHERE SetId IS NOT NULL GROUP BY SetId HAVING count(*) > 1)) AS duplicateFirstColumn
FROM workinghourssets
UNION ALL
SELECT 'workhours' AS tableName, count(*) AS "rows", count(*) FILTER (WHERE Id IS NULL) AS nullFirstColumn,
       count(*) FILTER (WHERE Id IN (SELECT Id FROM workhours WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) > 1)) AS duplicateFirstColumn
FROM workhours
UNION ALL
SELECT 'visittyperules' AS tableName, count(*) AS "rows", count(*) FILTER (WHERE SetId IS NULL) AS nullFirstColumn,
       count(*) FILTER (WHERE SetId IN (SELECT SetId FROM visittyperules WHERE SetId IS NOT NULL GROUP BY SetId HAVING count(*) > 1)) AS duplicateFirstColumn
FROM visittyperules
