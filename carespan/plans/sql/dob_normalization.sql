-- Birth-date text parsed as M/d/yyyy and rendered in US and ISO styles.
WITH p AS (SELECT uid, CASE WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN try_cast(split_part(dob, '/', 3) || '-' || lpad(split_part(dob, '/', 1), 2, '0')
                               || '-' || lpad(split_part(dob, '/', 2), 2, '0') AS DATE) END AS birthDate FROM users)
SELECT uid, birthDate, strftime(birthDate, '%m/%d/%Y') AS dobUs, strftime(birthDate, '%Y-%m-%d') AS dobIso,
       birthDate IS NOT NULL AS dobValid
FROM p
