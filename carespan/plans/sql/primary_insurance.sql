-- Primary (sequence 1) live policy per patient.
WITH c AS (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY Id) AS rn, count(*) OVER (PARTITION BY pid) AS n
    FROM insurancedetail WHERE SeqNo = 1 AND DeleteFlag = 0
)
SELECT pid AS patientId, Id AS policyId, insid AS insuranceId, GrId AS guarantorId, n AS candidates
FROM c WHERE rn = 1
