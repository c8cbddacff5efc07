-- Live member tests of each lab panel in display order.
SELECT m.parentID AS panelId, m.itemID AS itemId, m.itemName, m.displayIndex, p.itemName AS panelName,
       CAST(row_number() OVER (PARTITION BY m.parentID ORDER BY coalesce(m.displayIndex, 9999), m.itemID) AS INTEGER) AS ordinal
FROM itemdict m LEFT JOIN itemdict p ON p.itemID = m.parentID
WHERE m.parentID > 0 AND coalesce(m.deleteFlag, 0) = 0
