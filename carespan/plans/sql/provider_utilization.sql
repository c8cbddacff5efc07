-- Slots, capacity, matched bookings and slot states per provider and day.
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
), availability AS (
    SELECT s.doctorId, coalesce(d.PrintName, '') AS doctorName, s.slotDate,
           strftime(s.slotDate, '%Y-%m-%d') || ' ' || s.startTime AS start,
           strftime(s.slotDate, '%Y-%m-%d') || ' ' || s.endTime AS "end",
           coalesce(s.visitTypeId, '') AS visitTypeId,
           CAST(CASE WHEN coalesce(g.firstFacilityId, 0) <> 0 THEN g.firstFacilityId
                     WHEN s.schedFacilityId <> 0 THEN s.schedFacilityId END AS VARCHAR) AS facilityId,
           coalesce(f.Name, '') AS facilityName,
           s.TotalVisits,
           coalesce(g.bookedCount, 0) AS bookedCount,
           s.TotalVisits - coalesce(g.bookedCount, 0) AS totalVisit,
           CAST(CASE WHEN coalesce(g.bookedCount, 0) = 0 THEN 1 ELSE 0 END AS INTEGER) AS free,
           CASE WHEN coalesce(g.bookedCount, 0) = 0 THEN 'FREE'
                WHEN coalesce(g.bookedCount, 0) < s.TotalVisits THEN 'PARTIAL'
                ELSE 'BOOKED' END AS slotStatus,
           CAST(dayofweek(s.slotDate) AS INTEGER) AS nWeekDay,
           CAST((CAST(substr(s.endTime, 1, 2) AS INTEGER) * 60 + CAST(substr(s.endTime, 4, 2) AS INTEGER))
              - (CAST(substr(s.startTime, 1, 2) AS INTEGER) * 60 + CAST(substr(s.startTime, 4, 2) AS INTEGER))
                AS INTEGER) AS size,
           CASE WHEN g.firstEncounterId IS NULL THEN '' ELSE 'ENC-' || CAST(g.firstEncounterId AS VARCHAR) END AS encounterId,
           coalesce(CAST(g.firstPatientId AS VARCHAR), '') AS patId
    FROM slots s
    LEFT JOIN groups g
      ON g.doctorId = s.doctorId AND g.bookDate = s.slotDate AND g.startTime = s.startTime
     AND g.visitKey = lower(coalesce(s.visitTypeId, ''))
    LEFT JOIN doctors d ON d.doctorID = s.doctorId
    LEFT JOIN edi_facilities f
      ON f.DeleteFlag = 0
     AND f.Id = CASE WHEN coalesce(g.firstFacilityId, 0) <> 0 THEN g.firstFacilityId
                     WHEN s.schedFacilityId <> 0 THEN s.schedFacilityId END
)
SELECT doctorId, slotDate, count(*) AS slots, CAST(sum(coalesce(TotalVisits, 0)) AS BIGINT) AS capacity,
       CAST(sum(bookedCount) AS BIGINT) AS booked,
       count(*) FILTER (WHERE slotStatus = 'FREE') AS freeSlots,
       count(*) FILTER (WHERE slotStatus = 'PARTIAL') AS partialSlots,
       count(*) FILTER (WHERE slotStatus = 'BOOKED') AS fullSlots
FROM availability GROUP BY doctorId, slotDate
