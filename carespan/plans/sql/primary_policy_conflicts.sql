-- Patients with several live policies claiming sequence number 1.
SELECT pid AS patientId, count(*) AS policies, list(Id ORDER BY Id) AS policyIds
FROM insurancedetail WHERE SeqNo = 1 AND DeleteFlag = 0
GROUP BY pid HAVING count(*) > 1
