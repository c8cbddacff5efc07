-- Appointment outcomes per provider and month over live encounters.
SELECT doctorID AS doctorId, CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) AS appointments,
       count(*) FILTER (WHERE upper(trim(STATUS)) = 'NS') AS noShows,
       count(*) FILTER (WHERE starts_with(upper(trim(STATUS)), 'CAN')) AS cancelled,
       count(*) FILTER (WHERE upper(trim(STATUS)) = 'R/S') AS rescheduled,
       count(*) FILTER (WHERE upper(trim(STATUS)) IN ('ARR', 'CHK')) AS arrived,
       round(count(*) FILTER (WHERE upper(trim(STATUS)) = 'NS') / count(*), 4) AS noShowRate
FROM enc
WHERE coalesce(deleteFlag, 0) = 0 AND date IS NOT NULL AND STATUS IS NOT NULL
GROUP BY doctorID, date_trunc('month', date)
