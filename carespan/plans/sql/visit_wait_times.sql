WITH waits AS (
    SELECT coalesce(e.facilityId, 0) AS facilityId, strftime(u.t.UTCArrTime, '%Y-%m') AS month,
           date_diff('microsecond', u.t.UTCArrTime, u.t.UTCTimeIn) / 60000000.0 AS wait
    FROM (SELECT enc_utctimes AS t FROM chart_records WHERE enc_utctimes IS NOT NULL) AS u
    JOIN enc AS e ON e.encounterID = u.t.encounterID
    WHERE coalesce(e.deleteFlag, 0) = 0 AND u.t.UTCTimeIn >= u.t.UTCArrTime
)
SELECT facilityId, month, count(*) AS visits, avg(wait) AS meanWait,
       quantile_disc(wait, 0.5) AS medianWait, quantile_disc(wait, 0.9) AS p90Wait
FROM waits GROUP BY facilityId, month
