-- Live, uncancelled bookings per provider, day, start time and visit type.
WITH bookings AS (
    SELECT doctorID AS doctorId, CAST(date AS DATE) AS bookDate,
           strftime(startTime, '%H:%M:%S') AS startTime,
           lower(coalesce(trim(VisitType), '')) AS visitKey,
           coalesce(trim(VisitType), '') AS visitForm, encounterID, patientID, facilityId
    FROM enc
    WHERE deleteFlag = 0 AND CAST(date AS DATE) BETWEEN DATE '2026-04-08' AND DATE '2026-10-08'
      AND STATUS IS NOT NULL AND NOT starts_with(lower(STATUS), 'canc')
), booking_rank AS (
    SELECT *,
           row_number() OVER (PARTITION BY doctorId, bookDate, startTime, visitKey ORDER BY encounterID) AS rn,
           count(*) OVER (PARTITION BY doctorId, bookDate, startTime, visitKey) AS cnt,
           min(visitForm) OVER (PARTITION BY doctorId, bookDate, startTime, visitKey) AS minForm
    FROM bookings
), groups AS (
    SELECT doctorId, bookDate, startTime, visitKey, minForm AS visitTypeId, cnt AS bookedCount,
           encounterID AS firstEncounterId, patientID AS firstPatientId,
           coalesce(facilityId, 0) AS firstFacilityId
    FROM booking_rank WHERE rn = 1
)
SELECT doctorId, bookDate, startTime, visitTypeId, bookedCount, firstEncounterId, firstPatientId,
       firstFacilityId
FROM groups
