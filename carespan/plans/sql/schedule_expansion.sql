-- Live weekly slot rules expanded to dated slots, 2026-04-08 to 2026-10-08.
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
)
SELECT * FROM slots
