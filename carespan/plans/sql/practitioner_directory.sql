-- Active providers with display name and credentials.
SELECT d.doctorID AS id,
       CASE WHEN u.ulname IS NOT NULL AND u.ufname IS NOT NULL AND trim(coalesce(u.uminitial, '')) <> ''
                 THEN trim(u.ulname) || ',' || trim(u.ufname) || ' ' || trim(u.uminitial)
            WHEN u.ulname IS NOT NULL AND u.ufname IS NOT NULL THEN trim(u.ulname) || ',' || trim(u.ufname)
            WHEN u.ulname IS NOT NULL THEN trim(u.ulname)
            ELSE d.PrintName END AS fullname,
       coalesce(u.sex, '') AS sex, coalesce(u.LANGUAGE, '') AS languages,
       coalesce(d.providerCode, '') AS providerCode, 0 AS inactive,
       coalesce(d.providerStatus, 0) AS status, coalesce(u.uname, '') AS userName,
       coalesce(u.primaryservicelocation, 0) AS primarylocation, coalesce(d.PrintName, '') AS dbprintname,
       CASE WHEN regexp_full_match(d.NPI, '[0-9]+') THEN try_cast(d.NPI AS BIGINT) END AS NPI,
       coalesce(d.regp2pnpi, 0) AS P2PNPI,
       CASE WHEN trim(coalesce(u.suffix, '')) <> '' THEN u.suffix ELSE coalesce(u.degreeCredentials, '') END AS Credentials,
       coalesce(d.speciality, '') AS Specialty
FROM doctors d LEFT JOIN users u ON u.uid = d.doctorID
WHERE trim(coalesce(d.PrintName, '')) <> '' AND trim(coalesce(d.providerCode, '')) <> ''
  AND coalesce(d.inactive, 0) = 0
  AND (u.uid IS NULL OR coalesce(u.delFlag, 0) = 0)
