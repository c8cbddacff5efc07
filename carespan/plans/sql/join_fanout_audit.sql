-- Rows each lookup multiplies because the looked-up key repeats.
WITH checks(relation, ord) AS (VALUES
    ('patients.refPrId->users.updid', 1), ('patients.rendPrId->users.updid', 2),
    ('social.encounterID->enc', 3), ('problemlist.userid->users', 4), ('problemlist.asmtId->itemdict', 5),
    ('enc.patientID->patients', 6), ('enc.doctorID->doctors', 7), ('enc.facilityId->edi_facilities', 8),
    ('insurancedetail.GrId->users', 9), ('visittyperules.SetId->workhours', 10),
    ('workhours.SetId->workinghourssets', 11)
), pairs AS (
    SELECT 'patients.refPrId->users.updid' AS relation, c.refPrId AS k, p.n FROM patients c
      JOIN (SELECT updid AS k, count(*) AS n FROM users WHERE updid IS NOT NULL GROUP BY updid HAVING count(*) > 1) p ON p.k = c.refPrId
    UNION ALL
    SELECT 'patients.rendPrId->users.updid', c.rendPrId, p.n FROM patients c
      JOIN (SELECT updid AS k, count(*) AS n FROM users WHERE updid IS NOT NULL GROUP BY updid HAVING count(*) > 1) p ON p.k = c.rendPrId
    UNION ALL
    SELECT 'social.encounterID->enc', c.encounterID, p.n FROM social c
      JOIN (SELECT encounterID AS k, count(*) AS n FROM enc GROUP BY encounterID HAVING count(*) > 1) p ON p.k = c.encounterID
    UNION ALL
    SELECT 'problemlist.userid->users', c.userid, p.n FROM problemlist c
      JOIN (SELECT uid AS k, count(*) AS n FROM users GROUP BY uid HAVING count(*) > 1) p ON p.k = c.userid
    UNION ALL
    SELECT 'problemlist.asmtId->itemdict', c.asmtId, p.n FROM problemlist c
      JOIN (SELECT itemID AS k, count(*) AS n FROM itemdict GROUP BY itemID HAVING count(*) > 1) p ON p.k = c.asmtId
    UNION ALL
    SELECT 'enc.patientID->patients', c.patientID, p.n FROM enc c
      JOIN (SELECT pid AS k, count(*) AS n FROM patients GROUP BY pid HAVING count(*) > 1) p ON p.k = c.patientID
    UNION ALL
    SELECT 'enc.doctorID->doctors', c.doctorID, p.n FROM enc c
      JOIN (SELECT doctorID AS k, count(*) AS n FROM doctors GROUP BY doctorID HAVING count(*) > 1) p ON p.k = c.doctorID
    UNION ALL
    SELECT 'enc.facilityId->edi_facilities', c.facilityId, p.n FROM enc c
      JOIN (SELECT Id AS k, count(*) AS n FROM edi_facilities GROUP BY Id HAVING count(*) > 1) p ON p.k = c.facilityId
    UNION ALL
    SELECT 'insurancedetail.GrId->users', c.GrId, p.n FROM insurancedetail c
      JOIN (SELECT uid AS k, count(*) AS n FROM users GROUP BY uid HAVING count(*) > 1) p ON p.k = c.GrId
    UNION ALL
    SELECT 'visittyperules.SetId->workhours', c.SetId, p.n FROM visittyperules c
      JOIN (SELECT Id AS k, count(*) AS n FROM workhours GROUP BY Id HAVING count(*) > 1) p ON p.k = c.SetId
    UNION ALL
    SELECT 'workhours.SetId->workinghourssets', c.SetId, p.n FROM workhours c
      JOIN (SELECT SetId AS k, count(*) AS n FROM workinghourssets GROUP BY SetId HAVING count(*) > 1) p ON p.k = c.SetId
)
SELECT c.relation, count(DISTINCT x.k) AS duplicatedKeys, count(x.k) AS affectedRows,
       CAST(coalesce(sum(x.n - 1), 0) AS BIGINT) AS extraRows
FROM checks c LEFT JOIN pairs x ON x.relation = c.relation
GROUP BY c.relation
