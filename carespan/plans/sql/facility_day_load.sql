-- Live, uncancelled visits per facility and day.
WITH v AS (
    SELECT coalesce(facilityId, 0) AS facilityId, CAST(date AS DATE) AS visitDate, patientID, doctorID
    FROM enc
    WHERE deleteFlag = 0 AND date IS NOT NULL
      AND STATUS IS NOT NULL AND NOT starts_with(lower(STATUS), 'canc')
)
SELECT v.facilityId, v.visitDate, coalesce(max(f.Name), '') AS facilityName, count(*) AS visits,
       count(DISTINCT CASE WHEN v.patientID <> 0 THEN v.patientID END) AS patients,
       count(DISTINCT v.doctorID) AS providers
FROM v LEFT JOIN edi_facilities f ON f.Id = v.facilityId AND f.DeleteFlag = 0
GROUP BY v.facilityId, v.visitDate
