-- Text (83) and status (91) answers per encounter, item and display index.
WITH cand AS (
    SELECT encounterID, itemID, displayIndex, propID, trim(value) AS v
    FROM social
    WHERE propID IN (83, 91) AND trim(value) <> ''
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY encounterID, itemID, displayIndex, propID
        ORDER BY lower(v) DESC, v ASC) AS rn
    FROM cand
), groups AS (
    SELECT DISTINCT encounterID, itemID, displayIndex FROM social
)
SELECT g.encounterID AS encounterId, g.itemID AS itemId, g.displayIndex,
       max(CASE WHEN r.propID = 83 THEN r.v END) AS v83,
       max(CASE WHEN r.propID = 91 THEN r.v END) AS v91
FROM groups g
LEFT JOIN ranked r
  ON r.rn = 1 AND r.encounterID = g.encounterID AND r.itemID = g.itemID
 AND r.displayIndex IS NOT DISTINCT FROM g.displayIndex
GROUP BY g.encounterID, g.itemID, g.displayIndex
