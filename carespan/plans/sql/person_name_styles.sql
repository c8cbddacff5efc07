-- Person names in comma, list and directory styles.
SELECT uid,
       coalesce(ulname, '') || ', ' || coalesce(ufname, '') AS commaName,
       trim(trim(coalesce(ulname, ''))
            || CASE WHEN trim(coalesce(suffix, '')) <> '' THEN ' ' || trim(suffix) ELSE '' END
            || ', ' || trim(coalesce(ufname, ''))
            || CASE WHEN trim(coalesce(uminitial, '')) <> '' THEN ', ' || trim(uminitial) ELSE '' END) AS listName,
       CASE WHEN ulname IS NOT NULL AND ufname IS NOT NULL
                 THEN trim(ulname) || ',' || trim(ufname)
                      || CASE WHEN trim(coalesce(uminitial, '')) <> '' THEN ' ' || trim(uminitial) ELSE '' END
            WHEN ulname IS NOT NULL THEN trim(ulname) END AS directoryName
FROM users
