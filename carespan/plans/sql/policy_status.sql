-- Active flag of every live policy at 2026-04-08 from its end date.
WITH p AS (SELECT Id, pid, CASE WHEN regexp_full_match(endDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
                 THEN try_cast(substr(endDate, 1, 10) AS DATE)
            WHEN regexp_full_match(endDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN try_cast(substr(endDate, 7, 4) || '-' || substr(endDate, 1, 2) || '-' || substr(endDate, 4, 2) AS DATE) END AS endDate FROM insurancedetail WHERE DeleteFlag = 0)
SELECT Id AS policyId, pid AS patientId, endDate,
       CASE WHEN endDate < DATE '2026-04-08' THEN 'I' ELSE 'A' END AS active
FROM p
