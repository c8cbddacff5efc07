-- Live facilities with a one-line address, in name order.
SELECT Id AS id, Name AS name,
       trim(coalesce(AddressLine1, '')
            || CASE WHEN trim(coalesce(AddressLine2, '')) <> '' THEN ' ' || AddressLine2 ELSE '' END) AS address,
       City AS city, State AS state, Zip AS zip, POS AS pos,
       CAST(row_number() OVER (ORDER BY lower(rtrim(Name)) ASC NULLS FIRST, Id) AS INTEGER) AS ordinal
FROM edi_facilities WHERE DeleteFlag = 0
