-- Booking groups that no schedule slot matches.
WITH slot_rules AS (
    SELECT s.UserId, s.StartDate, s.EndDate, w.facilityId, w.Weekday,
           r.VisitTypeId, r.StartTime, r.EndTime, r.TotalVisits
    FROM visittyperules r
    JOIN workhours w ON w.Id = r.SetId
    JOIN workinghourssets s ON s.SetId = w.SetId
    WHERE s.DeleteFlag = 0 AND s.StartDate <= DATE '2026-10-08'
      AND (s.EndDate IS NULL OR s.EndDate >= DATE '2026-04-08')
), days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(TIMESTAMP '2026-04-08', TIMESTAMP '2026-10-08', INTERVAL 1 DAY) t(d)
), slots AS (
    SELECT DISTINCT r.UserId AS doctorId, d.day AS slotDate, trim(r.VisitTypeId) AS visitTypeId,
           strftime(r.StartTime, '%H:%M:%S') AS startTime, strftime(r.EndTime, '%H:%M:%S') AS endTime,
           r.TotalVisits, coalesce(r.facilityId, 0) AS schedFacilityId
    FROM slot_rules r
    JOIN days d ON isodow(d.day) = r.Weekday AND d.day >= r.StartDate
               AND (r.EndDate IS NULL OR d.day <= r.EndDate)
), bookings AS (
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
SELECT g.doctorId, g.bookDate, g.startTime, g.visitTypeId, g.bookedCount, g.firstEncounterId
FROM groups g
WHERE NOT EXISTS (
    SELECT 1 FROM slots s
    WHERE s.doctorId = g.doctorId AND s.slotDate = g.bookDate AND s.startTime = g.startTime
      AND lower(coalesce(s.visitTypeId, '')) = g.visitKey)
