-- Answers repeated unchanged on more than one encounter of a patient.
SELECT e.patientID AS patientId, s.itemID AS itemId, trim(s.value) AS answer,
       count(DISTINCT s.encounterID) AS encounters, count(*) AS "rows"
FROM social s
JOIN enc e ON e.encounterID = s.encounterID
WHERE trim(s.value) <> ''
GROUP BY e.patientID, s.itemID, trim(s.value)
HAVING count(DISTINCT s.encounterID) > 1
