-- Row counts per stored value of the main code columns.
SELECT 'enc.STATUS' AS columnName, STATUS AS code, count(*) AS "rows" FROM enc GROUP BY STATUS
UNION ALL SELECT 'enc.VisitType', VisitType, count(*) FROM enc GROUP BY VisitType
UNION ALL SELECT 'enc.encType', CAST(encType AS VARCHAR), count(*) FROM enc GROUP BY encType
UNION ALL SELECT 'enc.POS', CAST(POS AS VARCHAR), count(*) FROM enc GROUP BY POS
UNION ALL SELECT 'social.propID', CAST(propID AS VARCHAR), count(*) FROM social GROUP BY propID
UNION ALL SELECT 'insurancedetail.InsType', InsType, count(*) FROM insurancedetail GROUP BY InsType
UNION ALL SELECT 'patients.ethnicity', ethnicity, count(*) FROM patients GROUP BY ethnicity
