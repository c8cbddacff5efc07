-- Rows that break documented formats.
SELECT 'dob_format' AS "check", 'users' AS tableName, uid AS rowKey FROM users
WHERE dob IS NOT NULL AND NOT coalesce(regexp_full_match(dob, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND try_cast(substr(dob, 7, 4) || '-' || substr(dob, 1, 2) || '-' || substr(dob, 4, 2) AS DATE) IS NOT NULL, false)
UNION ALL
SELECT 'facility_unset', 'enc', encounterID FROM enc
WHERE coalesce(deleteFlag, 0) = 0 AND coalesce(facilityId, 0) = 0
UNION ALL
SELECT 'facility_unknown', 'enc', encounterID FROM enc
WHERE facilityId > 0 AND facilityId NOT IN (SELECT Id FROM edi_facilities WHERE DeleteFlag = 0)
UNION ALL
SELECT 'schedule_facility_unset', 'workhours', Id FROM workhours WHERE coalesce(facilityId, 0) = 0
UNION ALL
SELECT 'flag_not_boolean', 'enc', encounterID FROM enc
WHERE coalesce(deleteFlag NOT IN (0, 1), false) OR coalesce(encLock NOT IN (0, 1), false)
   OR coalesce(newPt NOT IN (0, 1), false)
