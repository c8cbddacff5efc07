-- Live encounters with patient, provider and resource names.
SELECT e.encounterID AS encounterId, e.patientID AS patientId, e.doctorID AS doctorId,
       e.ResourceId AS resourceId,
       CASE WHEN up.uid IS NULL THEN '' ELSE coalesce(up.ulname, '') || ', ' || coalesce(up.ufname, '') END AS patientName,
       CASE WHEN d.doctorID IS NULL THEN '' ELSE coalesce(d.PrintName, '') END AS providerName,
       CASE WHEN ur.uid IS NULL THEN '' ELSE coalesce(ur.ulname, '') || ', ' || coalesce(ur.ufname, '') END AS resourceName
FROM enc e
LEFT JOIN users up ON up.uid = e.patientID
LEFT JOIN users ur ON ur.uid = e.ResourceId
LEFT JOIN doctors d ON d.doctorID = e.doctorID
WHERE coalesce(e.deleteFlag, 0) = 0
