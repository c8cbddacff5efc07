-- Appointment view of every encounter.
SELECT e.encounterID AS encounterId, strftime(e.startTime, '%H:%M:%S') AS time,
       strftime(e.endTime, '%H:%M:%S') AS endTime, strftime(e.date, '%Y-%m-%d') AS date,
       e.STATUS AS status, e.patientID AS patientId, p.ControlNo,
       coalesce(u.ulname, '')
         || CASE WHEN trim(coalesce(u.suffix, '')) <> '' THEN ' ' || u.suffix ELSE '' END
         || ', ' || coalesce(u.ufname, '') || ', ' || coalesce(u.uminitial, '') AS name,
       strftime(CASE WHEN regexp_full_match(u.dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                      THEN try_cast(split_part(u.dob, '/', 3) || '-' || lpad(split_part(u.dob, '/', 1), 2, '0')
                                    || '-' || lpad(split_part(u.dob, '/', 2), 2, '0') AS DATE)
                     WHEN regexp_full_match(u.dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(u.dob AS DATE) END,
                '%m/%d/%Y') AS dob,
       u.sex, u.umobileno AS cellphoneNo, u.upPhone, u.uemail, p.employerPhone AS empPhone, e.reason,
       e.VisitType AS visitType,
       CASE lower(rtrim(e.VisitType)) WHEN 'np' THEN 'New Patient' WHEN 'ep' THEN 'Established Patient'
            WHEN 'fu' THEN 'Follow Up' WHEN 'con' THEN 'Consultation' ELSE e.VisitType END AS visitTypeDetails,
       CASE WHEN trim(coalesce(e.Notes, '')) <> '' THEN e.Notes ELSE e.generalNotes END AS notes,
       e.generalNotes, e.facilityId, coalesce(f.Name, '') AS facilityName, e.POS, e.encType,
       e.doctorID AS doctorid, e.ResourceId, p.SelfPay AS selfPay,
       strftime(e.arrivedTime, '%Y-%m-%d') AS arrivedTime, strftime(e.depTime, '%Y-%m-%d') AS depTime
FROM enc e
LEFT JOIN patients p ON p.pid = e.patientID
LEFT JOIN users u ON u.uid = e.patientID
LEFT JOIN edi_facilities f ON f.Id = e.facilityId AND f.DeleteFlag = 0
