-- Latest non-blank answer per patient and question over live encounters.
WITH cand AS (
    SELECT encounterID, itemID, displayIndex, propID, trim(value) AS v
    FROM social
    WHERE propID IN (83, 91) AND trim(value) <> ''
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY encounterID, itemID, displayIndex, propID
        ORDER BY lower(v) DESC, v ASC) AS rn
    FROM cand
), piv AS (
    SELECT encounterID, itemID, displayIndex,
           coalesce(max(CASE WHEN propID = 83 THEN v END),
                    max(CASE WHEN propID = 91 THEN v END)) AS socialValue
    FROM ranked WHERE rn = 1
    GROUP BY encounterID, itemID, displayIndex
), latest AS (
    SELECT e.patientID AS patientId, p.itemID AS itemId, p.displayIndex, p.socialValue,
           row_number() OVER (
               PARTITION BY e.patientID, p.itemID
               ORDER BY e.date DESC NULLS LAST, p.encounterID DESC, p.displayIndex ASC NULLS LAST) AS rn
    FROM piv p
    JOIN enc e ON e.encounterID = p.encounterID AND coalesce(e.deleteFlag, 0) = 0
)
SELECT l.patientId, l.itemId, coalesce(i.itemName, '') AS socialName, l.socialValue,
       l.displayIndex,
       CAST(row_number() OVER (PARTITION BY l.patientId
                               ORDER BY coalesce(l.displayIndex, 9999), l.itemId) AS INTEGER) AS ordinal
FROM latest l
LEFT JOIN itemdict i ON i.itemID = l.itemId AND coalesce(i.deleteFlag, 0) = 0
WHERE l.rn = 1
