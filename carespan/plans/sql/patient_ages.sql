-- Completed age at 2026-04-08 from the person record's birth date.
WITH b AS (SELECT uid, CASE WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN try_cast(split_part(dob, '/', 3) || '-' || lpad(split_part(dob, '/', 1), 2, '0')
                               || '-' || lpad(split_part(dob, '/', 2), 2, '0') AS DATE) END AS birthDate FROM users),
a AS (
    SELECT p.pid AS patientId, b.birthDate,
           CASE WHEN b.birthDate <= DATE '2026-04-08'
                THEN CAST(2026 - year(b.birthDate)
                          - CASE WHEN month(b.birthDate) > 4 OR (month(b.birthDate) = 4 AND day(b.birthDate) > 8)
                                 THEN 1 ELSE 0 END AS INTEGER) END AS years
    FROM patients p LEFT JOIN b ON b.uid = p.pid
)
SELECT patientId, birthDate, years, CAST(years AS VARCHAR) || ' Y' AS age FROM a
