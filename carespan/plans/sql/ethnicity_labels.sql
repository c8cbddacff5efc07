-- Ethnicity codes decoded to display labels.
SELECT pid AS patientId, ethnicity AS ethnicityCode,
       CASE lower(rtrim(ethnicity))
            WHEN 'asku' THEN 'Declined to Specify'
            WHEN 'h' THEN 'Hispanic or Latino'
            WHEN 'nh' THEN 'Not Hispanic or Latino'
            WHEN 'unk' THEN 'Unknown'
            ELSE ethnicity END AS ethnicity
FROM patients
