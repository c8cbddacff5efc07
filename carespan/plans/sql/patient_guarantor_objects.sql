-- Responsible-party object per patient.
SELECT p.pid AS patientId,
       {'guarantorId': p.GrId,
        'guarantorName': coalesce(u.ulname || ', ' || u.ufname, ''),
        'guarantorPhone': coalesce(u.upPhone, ''),
        'guarantorRelation': p.GrRel,
        'isGuarantorPatient': p.IsGrPt} AS responsibleParty
FROM patients p LEFT JOIN users u ON u.uid = p.GrId
