WITH visits AS (SELECT * FROM enc WHERE coalesce(deleteFlag, 0) = 0),
labs AS (SELECT labdata.* FROM order_records WHERE labdata IS NOT NULL AND coalesce(labdata.deleteFlag, 0) = 0),
scripts AS (SELECT oldrxmain.* FROM order_records WHERE oldrxmain IS NOT NULL),
events AS (
  SELECT patientID AS patientId, date AS moment, 'visit' AS kind, encounterID AS sourceId, reason AS title FROM visits
  UNION ALL
  SELECT v.patientID, l.collDate, 'lab', l.ReportId, i.itemName
  FROM labs l JOIN visits v ON v.encounterID = l.EncounterId LEFT JOIN itemdict i ON i.itemID = l.ItemId
  UNION ALL
  SELECT v.patientID, s.StartDate, 'prescription', s.OldRxId, s.MedicineName
  FROM scripts s JOIN visits v ON v.encounterID = s.encounterId
  UNION ALL
  SELECT immunizations.patientId, immunizations.givenDate, 'immunization', immunizations.ImmunizationId,
         immunizations.vaccinename
  FROM chart_records WHERE immunizations IS NOT NULL AND coalesce(immunizations.deleteFlag, 0) = 0
  UNION ALL
  SELECT document.PatientId, document.scanDate, 'document', document.docID, document.customName
  FROM chart_records WHERE document IS NOT NULL AND coalesce(document.delFlag, 0) = 0
  UNION ALL
  SELECT referral.patientID, referral.date, 'referral', referral.ReferralId, referral.reason
  FROM chart_records WHERE referral IS NOT NULL AND coalesce(referral.deleteFlag, 0) = 0),
dated AS (
  SELECT patientId, CASE WHEN year(moment) NOT IN (1900, 1901) THEN CAST(moment AS DATE) END AS eventDate, kind, sourceId,
         coalesce(title, '') AS title
  FROM events WHERE patientId <> 0)
SELECT patientId,
       row_number() OVER (PARTITION BY patientId ORDER BY eventDate DESC NULLS LAST, kind, sourceId) AS ordinal,
       eventDate, kind, sourceId, title
FROM dated
