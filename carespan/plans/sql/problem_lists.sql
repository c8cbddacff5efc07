-- Live problem-list entries with item name and author, in display order.
SELECT pl.patientId,
       CAST(row_number() OVER (PARTITION BY pl.patientId ORDER BY coalesce(pl.displayIndex, 9999), pl.SlNo) AS INTEGER) AS ordinal,
       CAST(pl.asmtId AS VARCHAR) AS itemid, CAST(pl.encounterId AS VARCHAR) AS encounterid,
       CAST(pl.userid AS VARCHAR) AS userid,
       coalesce(i.itemName, '') AS itemname,
       coalesce(u.ulname, '') || ', ' || coalesce(u.ufname, '') AS username,
       coalesce(pl.notes, '') AS notes, coalesce(pl.ProblemType, '') AS problemtype,
       coalesce(pl.condition, '') AS condition, coalesce(pl.AddedDate, '') AS AddedDate,
       coalesce(pl.onsetdate, '') AS onsetdate, coalesce(pl.logdate, '') AS logdate,
       coalesce(pl.WUStatus, '') AS wustatus, coalesce(pl.specify, '') AS specify,
       coalesce(pl.Risk, '') AS risk, coalesce(pl.resolvedon, '') AS resolvedon,
       coalesce(CAST(pl.inactiveFlag AS VARCHAR), '0') AS inactiveFlag,
       coalesce(CAST(pl.newlyadded AS VARCHAR), '0') AS convFlag
FROM problemlist pl
LEFT JOIN itemdict i ON pl.asmtId > 0 AND i.itemID = pl.asmtId AND coalesce(i.deleteFlag, 0) = 0
LEFT JOIN users u ON u.uid = pl.userid
WHERE coalesce(pl.deleteFlag, 0) = 0
