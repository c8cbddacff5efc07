-- Booked slots with the patient, contact data, reason and status of their first booking.
WITH days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(TIMESTAMP '2026-04-08', TIMESTAMP '2026-10-08', INTERVAL 1 DAY) t(d)
), slots AS (
    SELECT DISTINCT s.UserId AS doctorId, d.day AS slotDate, trim(r.VisitTypeId) AS visitTypeId,
           strftime(r.StartTime, '%H:%M:%S') AS startTime, strftime(r.EndTime, '%H:%M:%S') AS endTime,
           r.TotalVisits, coalesce(w.facilityId, 0) AS facilityId
    FROM visittyperules r
    JOIN workhours w ON w.Id = r.SetId
    JOIN workinghourssets s ON s.SetId = w.SetId AND s.DeleteFlag = 0
    JOIN days d ON isodow(d.day) = w.Weekday AND d.day >= s.StartDate AND d.day <= coalesce(s.EndDate, d.day)
), bookings AS (
    SELECT doctorID AS doctorId, CAST(date AS DATE) AS slotDate, strftime(startTime, '%H:%M:%S') AS startTime,
           lower(coalesce(trim(VisitType), '')) AS visitKey, count(*) AS bookedCount, min(encounterID) AS encounterID
    FROM enc
    WHERE deleteFlag = 0 AND STATUS IS NOT NULL AND NOT starts_with(lower(STATUS), 'canc')
    GROUP BY ALL
)
SELECT s.doctorId, s.slotDate, strftime(s.slotDate, '%Y-%m-%d') || ' ' || s.startTime AS start,
       coalesce(s.visitTypeId, '') AS visitTypeId, b.bookedCount, 'ENC-' || b.encounterID AS encounterId,
       e.patientID AS patId,
       CASE WHEN u.uid IS NULL THEN '' ELSE
           trim(coalesce(u.ulname, ''))
           || CASE WHEN trim(coalesce(u.suffix, '')) <> '' THEN ' ' || trim(u.suffix) ELSE '' END
           || ', ' || trim(coalesce(u.ufname, ''))
           || CASE WHEN trim(coalesce(u.uminitial, '')) <> '' THEN ', ' || trim(u.uminitial) ELSE '' END
       END AS patName,
       CASE WHEN regexp_full_match(u.dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN coalesce(strftime(try_strptime(u.dob, '%m/%d/%Y'), '%m/%d/%Y'), '') ELSE '' END AS dob,
       coalesce(u.uemail, '') AS email, coalesce(u.umobileno, '') AS cellphoneNo, coalesce(u.upPhone, '') AS upPhone,
       coalesce(e.reason, '') AS reason, coalesce(e.STATUS, '') AS status, coalesce(e.generalNotes, '') AS generalNotes,
       CASE WHEN e.newPt = 1 THEN 'Y' ELSE 'N' END AS newPt, coalesce(e.ResourceId, e.doctorID) AS resources
FROM slots s
JOIN bookings b ON b.doctorId = s.doctorId AND b.slotDate = s.slotDate AND b.startTime = s.startTime
               AND b.visitKey = lower(coalesce(s.visitTypeId, ''))
JOIN enc e ON e.encounterID = b.encounterID
LEFT JOIN users u ON u.uid = e.patientID
