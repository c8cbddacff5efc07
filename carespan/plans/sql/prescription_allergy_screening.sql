WITH scripts AS (
  SELECT s.OldRxId AS oldRxId, nullif(e.patientID, 0) AS patientId, s.ItemId AS item,
         ' ' || trim(regexp_replace(lower(s.MedicineName), '[^\p{L}\p{Nd}]+', ' ', 'g')) || ' ' AS name
  FROM (SELECT oldrxmain.* FROM order_records WHERE oldrxmain IS NOT NULL) s LEFT JOIN enc e ON e.encounterID = s.encounterId),
known AS (
  SELECT recordId, allergies.*, trim(regexp_replace(lower(allergies.drug), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS name
  FROM chart_records WHERE allergies IS NOT NULL),
compared AS (
  SELECT s.oldRxId, k.recordId, k.drug, k.criticality, k.status,
         coalesce(k.itemID = s.item AND k.itemID > 0, false) AS by_item,
         coalesce(k.name <> '' AND contains(s.name, ' ' || k.name || ' '), false) AS by_name
  FROM scripts s JOIN known k ON k.patientID = s.patientId),
alerts AS (
  SELECT oldRxId, count(*) AS checked,
         list({'allergyRecordId': recordId, 'drug': drug, 'criticality': criticality, 'status': status,
               'matchedBy': CASE WHEN by_item AND by_name THEN 'both' WHEN by_item THEN 'item' ELSE 'name' END}
              ORDER BY recordId) FILTER (by_item OR by_name) AS alerts
  FROM compared GROUP BY oldRxId)
SELECT s.oldRxId, s.patientId, coalesce(a.checked, 0) AS allergiesChecked, a.alerts
FROM scripts s LEFT JOIN alerts a USING (oldRxId)
