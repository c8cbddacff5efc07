WITH used AS (
    FROM (SELECT 'insurancedetail' AS tableName, AssignBenefits, EncEligibilityStatus, copayType, PaymentSource, PtSigSource,
                 GrRel::VARCHAR AS GrRel, IsGrPt::VARCHAR AS IsGrPt FROM insurancedetail)
    UNPIVOT (code FOR columnName IN (AssignBenefits, EncEligibilityStatus, copayType, PaymentSource, PtSigSource, GrRel, IsGrPt))
    UNION ALL
    FROM (SELECT 'patients' AS tableName, deceased::VARCHAR AS deceased, SelfPay::VARCHAR AS SelfPay, PtStatus::VARCHAR AS PtStatus,
                 bTranslator::VARCHAR AS bTranslator, IsGrPt::VARCHAR AS IsGrPt, RelInfo, RxConsent, GrRel::VARCHAR AS GrRel FROM patients)
    UNPIVOT (code FOR columnName IN (deceased, SelfPay, PtStatus, bTranslator, IsGrPt, RelInfo, RxConsent, GrRel))
    UNION ALL
    FROM (SELECT 'doctors' AS tableName, inactive::VARCHAR AS inactive, providerStatus::VARCHAR AS providerStatus FROM doctors)
    UNPIVOT (code FOR columnName IN (inactive, providerStatus))
    UNION ALL
    FROM (SELECT 'enc' AS tableName, "STATUS", VisitType, encType::VARCHAR AS encType, POS::VARCHAR AS POS FROM enc)
    UNPIVOT (code FOR columnName IN ("STATUS", VisitType, encType, POS))
    UNION ALL
    FROM (SELECT 'edi_facilities' AS tableName, POS::VARCHAR AS POS FROM edi_facilities) UNPIVOT (code FOR columnName IN (POS))
), documented(columnName, codes) AS (
    VALUES ('AssignBenefits', ['Y', 'N']), ('EncEligibilityStatus', ['V', 'U', 'I']), ('copayType', ['$', '%']),
           ('PaymentSource', ['CI']), ('PtSigSource', ['B']), ('GrRel', ['1']), ('IsGrPt', ['0', '1']), ('deceased', ['0', '1']),
           ('SelfPay', ['0', '1']), ('PtStatus', ['0', '1']), ('bTranslator', ['0', '1']), ('RelInfo', ['Y', 'N']),
           ('RxConsent', ['U', 'Y', 'N']), ('inactive', ['0', '1']), ('providerStatus', ['0', '1']),
           ('STATUS', ['PEN', 'ARR', 'CAN', 'VER']), ('VisitType', ['NP', 'FU']), ('encType', ['1', '11']), ('POS', ['11', '21', '22'])
)
SELECT tableName, columnName, rtrim(code, ' ') AS code, count(*) AS rows
FROM used JOIN documented USING (columnName)
WHERE rtrim(code, ' ') <> '' AND NOT list_contains(codes, rtrim(code, ' '))
GROUP BY ALL
