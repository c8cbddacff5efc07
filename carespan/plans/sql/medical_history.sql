-- Live problem-list entries reduced to item name or free text.
SELECT pl.patientId,
       CAST(row_number() OVER (PARTITION BY pl.patientId ORDER BY coalesce(pl.displayIndex, 9999), pl.SlNo) AS INTEGER) AS ordinal,
       CASE WHEN trim(coalesce(i.itemName, '')) <> '' THEN trim(i.itemName)
            ELSE trim(coalesce(pl.condition, '')) END AS problems,
       coalesce(pl.asmtId > 0, false) AS isStructured
FROM problemlist pl
LEFT JOIN itemdict i ON pl.asmtId > 0 AND i.itemID = pl.asmtId AND coalesce(i.deleteFlag, 0) = 0
WHERE coalesce(pl.deleteFlag, 0) = 0
