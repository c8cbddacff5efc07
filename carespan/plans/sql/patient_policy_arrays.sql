-- Ordered array of live policies per patient.
WITH e AS (
    SELECT pid, SeqNo, Id,
           {'ptInsId': Id, 'insId': insid, 'seqNo': SeqNo,
            'insOrder': CASE WHEN coalesce(insOrder, 0) <> 0 THEN CAST(insOrder AS VARCHAR) ELSE '' END,
            'stDate': coalesce(startDate, ''), 'endDate': coalesce(endDate, ''),
            'active': CASE WHEN CASE WHEN regexp_full_match(endDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
                 THEN try_cast(substr(endDate, 1, 10) AS DATE)
            WHEN regexp_full_match(endDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN try_cast(substr(endDate, 7, 4) || '-' || substr(endDate, 1, 2) || '-' || substr(endDate, 4, 2) AS DATE) END < DATE '2026-04-08' THEN 'I' ELSE 'A' END,
            'subscriberNumber': CASE WHEN regexp_full_match(subscriberNo, '[+-]?[0-9]+') THEN try_cast(subscriberNo AS BIGINT) END} AS item
    FROM insurancedetail WHERE DeleteFlag = 0
), a AS (
    SELECT pid, list(item ORDER BY SeqNo ASC NULLS FIRST, Id ASC) AS insurances FROM e GROUP BY pid
)
SELECT p.pid AS patientId, a.insurances FROM patients p LEFT JOIN a ON a.pid = p.pid
