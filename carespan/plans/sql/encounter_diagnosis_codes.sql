WITH diagnoses AS (
    SELECT diagnosis.EncounterId AS encounterId, diagnosis.ItemId AS itemId,
           row_number() OVER (PARTITION BY diagnosis.EncounterId
                              ORDER BY coalesce(diagnosis.displayIndex, 9999), diagnosis.SlNo NULLS FIRST,
                                       diagnosis.ItemId NULLS FIRST) AS place
    FROM chart_records WHERE diagnosis IS NOT NULL
), codes AS (
    SELECT mcmp_dxcode.itemId AS itemId, mcmp_dxcode.itemName AS itemName, mcmp_dxcode.code AS code
    FROM code_records WHERE mcmp_dxcode IS NOT NULL
), named AS (
    SELECT *, row_number() OVER (PARTITION BY lower(rtrim(itemName, ' ')) ORDER BY itemId) AS place
    FROM codes WHERE itemName IS NOT NULL
), recorded AS (
    SELECT m.encounterId, m.diagnosisItemId, max_by(m.diagnosisCode, m.Id) AS code
    FROM (SELECT edi_dfr_cptdiagnosismap AS m FROM chart_records WHERE edi_dfr_cptdiagnosismap IS NOT NULL) AS x
    WHERE coalesce(m.deleteFlag, 0) = 0 AND trim(m.diagnosisCode, ' ') <> ''
    GROUP BY ALL
)
SELECT d.encounterId, d.itemId, coalesce(o.itemName, n.itemName, i.itemName, '') AS dxName,
       coalesce(o.code, n.code, r.code, '') AS dxCode
FROM diagnoses AS d
LEFT JOIN codes AS o ON o.itemId = d.itemId
LEFT JOIN itemdict AS i ON i.itemID = d.itemId
LEFT JOIN named AS n ON lower(rtrim(i.itemName, ' ')) = lower(rtrim(n.itemName, ' ')) AND n.place = 1
LEFT JOIN recorded AS r ON r.encounterId = d.encounterId AND r.diagnosisItemId = d.itemId
WHERE d.place = 1
