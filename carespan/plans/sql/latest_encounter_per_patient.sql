-- Latest live encounter of every patient.
WITH ranked AS (
    SELECT e.*, row_number() OVER (PARTITION BY patientID ORDER BY date DESC NULLS LAST, encounterID DESC) AS rn
    FROM enc e WHERE coalesce(deleteFlag, 0) = 0
)
SELECT p.pid AS patientId, r.encounterID AS encounterId, CAST(r.date AS DATE) AS encDate,
       r.doctorID AS doctorId, r.facilityId
FROM patients p LEFT JOIN ranked r ON r.patientID = p.pid AND r.rn = 1
