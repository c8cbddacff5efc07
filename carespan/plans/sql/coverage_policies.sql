-- One typed coverage row per policy record.
SELECT Id AS id, pid AS patientId, insid AS insuranceId, AssignBenefits AS assignBenefits,
       CASE WHEN regexp_full_match(trim(copays), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(trunc(round(CAST(trim(copays) AS DECIMAL(38, 18)), 2)) AS INTEGER) END AS coPay,
       copayType, rtrim(EncEligibilityStatus) AS encEligibilityStatus,
       strftime(CASE WHEN regexp_full_match(endDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
                 THEN try_cast(substr(endDate, 1, 10) AS DATE)
            WHEN regexp_full_match(endDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN try_cast(substr(endDate, 7, 4) || '-' || substr(endDate, 1, 2) || '-' || substr(endDate, 4, 2) AS DATE) END, '%m/%d/%Y') AS endDate,
       groupName, CASE WHEN regexp_full_match(groupNo, '[+-]?[0-9]+') THEN try_cast(groupNo AS BIGINT) END AS groupNo,
       GrId AS guarantorId, GrRel AS guarantorRelation, InsType AS insType, InsuranceClass AS insuranceClass,
       IsGrPt AS isGuarantorPatient, PaymentSource AS paymentSource, PtSigSource AS ptSigSource,
       SeqNo AS seqNo, strftime(CASE WHEN regexp_full_match(startDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
                 THEN try_cast(substr(startDate, 1, 10) AS DATE)
            WHEN regexp_full_match(startDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN try_cast(substr(startDate, 7, 4) || '-' || substr(startDate, 1, 2) || '-' || substr(startDate, 4, 2) AS DATE) END, '%m/%d/%Y') AS startDate,
       CASE WHEN regexp_full_match(subscriberNo, '[+-]?[0-9]+') THEN try_cast(subscriberNo AS BIGINT) END AS subscriberNo
FROM insurancedetail
