"""Declared schemas of the source tables.

Every reader uses these instead of inferring types, so a drifted file is
caught at ingest and Parquet scans only decode the columns a job selects.
Keys are 64-bit integers; time-of-day columns are zone-less timestamps whose
date part is ignored; text dates stay text and are parsed by the jobs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

L, I, S, D, T = LongType(), IntegerType(), StringType(), DateType(), TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, StructType] = {
    "users": _schema(
        ("uid", L), ("ulname", S), ("ufname", S), ("uminitial", S), ("suffix", S), ("dob", S),
        ("sex", S), ("umobileno", S), ("upPhone", S), ("uemail", S), ("upaddress", S),
        ("upcity", S), ("upstate", S), ("zipcode", S), ("uname", S), ("degreeCredentials", S),
        ("LANGUAGE", S), ("preferredname", S), ("status", I), ("delFlag", I), ("webenabled", I),
        ("primaryservicelocation", L), ("updid", L)),
    "patients": _schema(
        ("pid", L), ("ControlNo", L), ("pmcId", L), ("GrId", L), ("GrRel", I), ("IsGrPt", I),
        ("refPrId", L), ("rendPrId", L), ("SelfPay", I), ("deceased", I), ("bTranslator", I),
        ("ethnicity", S), ("race", S), ("language", S), ("PtStatus", I), ("RelInfo", S),
        ("RxConsent", S), ("insname", S), ("employerPhone", S), ("regdate", T)),
    "doctors": _schema(
        ("doctorID", L), ("PrintName", S), ("providerCode", S), ("NPI", S), ("speciality", S),
        ("inactive", I), ("providerStatus", I), ("regp2pnpi", I)),
    "edi_facilities": _schema(
        ("Id", L), ("Name", S), ("code", S), ("POS", I), ("AddressLine1", S), ("AddressLine2", S),
        ("City", S), ("State", S), ("Zip", S), ("TimeZoneCode", S), ("DeleteFlag", I)),
    "enc": _schema(
        ("encounterID", L), ("patientID", L), ("doctorID", L), ("ResourceId", L), ("facilityId", L),
        ("deptid", L), ("POS", I), ("encType", I), ("deleteFlag", I), ("encLock", I), ("newPt", I),
        ("date", T), ("startTime", T), ("endTime", T), ("STATUS", S), ("VisitType", S),
        ("reason", S), ("Notes", S), ("generalNotes", S), ("roomNo", S), ("arrivedTime", T),
        ("depTime", T)),
    "insurancedetail": _schema(
        ("Id", L), ("pid", L), ("insid", L), ("GrId", L), ("DeleteFlag", I), ("SeqNo", I),
        ("MultipleCoPay", I), ("GrRel", I), ("insOrder", I), ("IsGrPt", I), ("startDate", S),
        ("endDate", S), ("copayType", S), ("copays", S), ("EncEligibilityStatus", S),
        ("groupNo", S), ("groupName", S), ("InsType", S), ("subscriberNo", S),
        ("AssignBenefits", S), ("InsuranceClass", S), ("PaymentSource", S), ("PtSigSource", S)),
    "itemdict": _schema(
        ("itemID", L), ("itemName", S), ("parentID", L), ("itemType", S), ("deleteFlag", I),
        ("displayIndex", I), ("itemDesc", S)),
    "social": _schema(
        ("encounterID", L), ("itemID", L), ("propID", L), ("displayIndex", I), ("value", S)),
    "problemlist": _schema(
        ("patientId", L), ("asmtId", L), ("encounterId", L), ("userid", L), ("deleteFlag", I),
        ("displayIndex", I), ("SlNo", I), ("inactiveFlag", I), ("newlyadded", I),
        ("condition", S), ("notes", S), ("ProblemType", S), ("AddedDate", S), ("onsetdate", S),
        ("logdate", S), ("WUStatus", S), ("specify", S), ("Risk", S), ("resolvedon", S)),
    "workinghourssets": _schema(
        ("SetId", L), ("UserId", L), ("DeleteFlag", I), ("StartDate", D), ("EndDate", D)),
    "workhours": _schema(("Id", L), ("SetId", L), ("facilityId", L), ("Weekday", I)),
    "visittyperules": _schema(
        ("SetId", L), ("VisitTypeId", S), ("StartTime", T), ("EndTime", T), ("TotalVisits", I)),
}

# Tables whose size does not grow with the population (a fixed facility list
# and a fixed item dictionary).  Only these are broadcast by hint; every other
# lookup is left to adaptive execution, which broadcasts from measured sizes.
BOUNDED_TABLES = frozenset({"edi_facilities", "itemdict"})


# Tables some resources read that the core record set may lack; jobs take
# them as optional DataFrames with these columns.
OPTIONAL_SCHEMAS: dict[str, StructType] = {
    "telenc": _schema(
        ("TicketID", L), ("encounterId", L), ("uid", L), ("Caller", S), ("message", S),
        ("actiontaken", S), ("priority", I), ("assignedTo", S), ("assignedToId", L),
        ("virtualflag", I), ("pmcid", L), ("teldeleteflag", I)),
    "pharmacy": _schema(
        ("pmcid", L), ("pharmacyname", S), ("delFlag", I), ("address", S), ("city", S), ("state", S),
        ("zip", S), ("phone", S), ("fax", S), ("NCPDPID", S)),
    "insurance": _schema(("insId", L), ("insuranceName", S), ("insurancecity", S), ("insurancestate", S)),
    "encstatushistory": _schema(("encId", L), ("logDate", T), ("UTClogDate", T)),
    "enc_utctimes": _schema(("encounterID", L), ("UTCArrTime", T), ("UTCDepTime", T), ("UTCTimeIn", T),
                            ("UTCTimeOut", T)),
}

OPTIONAL_SCHEMAS["visitcodes"] = _schema(("CodeId", I), ("telemedVisit", I))

OPTIONAL_SCHEMAS.update({
    "labdata": _schema(
        ("ReportId", L), ("EncounterId", L), ("ItemId", L), ("ordPhyId", L), ("ordPhyName", S),
        ("assignedToId", L), ("tolabid", L), ("transDate", T), ("collDate", T), ("collTime", T),
        ("ResultDate", T), ("result", S), ("status", I), ("priority", I), ("reason", S), ("Notes", S),
        ("deleteFlag", I), ("Type", I)),
    "labdatadetail": _schema(("ReportId", L), ("PropId", L), ("Value", S), ("flag", S)),
    "labdatadetailrefrange": _schema(("reportid", L), ("itemid", L), ("range", S)),
    "assessment_lab_history": _schema(
        ("LabId", L), ("encounterId", L), ("AsmtId", L), ("icdCode", S), ("icdGroup", S),
        ("FavouriteHistoryItem", I), ("delFlag", I)),
    "labdataex": _schema(("reportId", L), ("bodysitecode", S), ("interfacestatus", S)),
    "bodysites": _schema(("bodysitecode", S), ("bodysitename", S), ("deleteflag", I)),
    "config": _schema(("name", S), ("value", S)),
})

_RX_ATTRS = ["Strength", "Take", "Route", "Frequency", "Duration", "Dispense", "Refills", "Formulation"]

OPTIONAL_SCHEMAS.update({
    "oldrxmain": _schema(
        ("OldRxId", L), ("RxOrderNo", S), ("MedicineName", S), ("ItemId", L), ("encounterId", L),
        ("PatientsFlag", I), ("DoctorsFlag", I), ("AssessId", L), ("ndc_code", S), ("StartDate", T),
        ("StopDate", T), ("rxNotes", S), ("PreparedBy", S), ("PreparedById", L), ("Refill", I),
        ("FillStatus", S), ("LastTaken", T)),
    "assessment_rx_history": _schema(
        ("Id", L), ("OldRxId", L), ("AsmtId", L), ("encounterId", L), ("RxItemId", L), ("doctorId", L),
        ("delFlag", I), ("LastHistoryDate", T), ("encDate", T),
        *[x for a in _RX_ATTRS for x in ((f"Rx{a}Id", L), (f"Rx{a}Value", S))]),
    "oldrxdetail": _schema(("OldRxId", L), ("Prop", L), ("value", S)),
    "definition": _schema(("DefNum", L), ("ItemName", S), ("ItemValue", S)),
    "diagnosis": _schema(("EncounterId", L), ("ItemId", L), ("displayIndex", I), ("SlNo", I)),
    "edi_dfr_cptdiagnosismap": _schema(
        ("Id", L), ("encounterId", L), ("diagnosisItemId", L), ("diagnosisCode", S), ("deleteFlag", I)),
    "mcmp_dxcode": _schema(("itemId", L), ("itemName", S), ("code", S)),
    "rxhub_scriptlog": _schema(
        ("ID", L), ("EncounterId", L), ("ItemId", L), ("RxChannel", S), ("CSASchedule", S),
        ("TransactionTime", S), ("PharmacyName", S)),
    "oldrxmain_addlinfo": _schema(
        ("OldRxId", L), ("Rxorderno", S), ("documentedUserId", L), ("AdditionalInstructions", S),
        ("DAW", I), ("PharmacyId", L)),
})

OPTIONAL_SCHEMAS.update({
    "pharmacy": _schema(
        ("pmcid", L), ("pharmacyname", S), ("pharmacyaddress", S), ("pharmacyaddress2", S),
        ("pharmacycity", S), ("pharmacystate", S), ("pharmacyzip", S), ("pharmacyphone", S),
        ("pharmacyfax", S), ("pharmacyemail", S), ("NCPDPID", S), ("MailOrderPharmacy", I),
        ("EPrescribeEnabled", I), ("EPCSEnabled", I), ("delFlag", I)),
    "allergies": _schema(
        ("patientID", L), ("itemID", L), ("SMDamConceptID", L), ("allergytype", L), ("criticality", L),
        ("displayIndex", I), ("type", S), ("allergy", S), ("drug", S), ("ndc_code", S), ("onsetdate", S),
        ("status", S)),
    "allergytypes": _schema(("id", L), ("type", S)),
    "allergycriticality": _schema(("id", L), ("TYPE", S)),
    "immunizations": _schema(
        ("ImmunizationId", L), ("patientId", L), ("ItemId", L), ("vaccinename", S), ("givenDate", T),
        ("immstatus", S), ("GivenById", L), ("DoseNumber", S), ("deleteFlag", I)),
    "transcriptions": _schema(
        ("transcriptionid", L), ("encounterid", L), ("assignedtoid", L), ("reviewedbyid", L), ("status", I),
        ("readstatus", I), ("TYPE", I), ("deleteflag", I)),
    "document": _schema(
        ("PatientId", L), ("doc_Type", L), ("encId", L), ("FacilityId", L), ("fileName", S),
        ("customName", S), ("scanDate", T), ("ScannedBy", S), ("Description", S), ("Review", I),
        ("ReviewerId", L), ("ReviewerName", S), ("refType", I), ("delFlag", I)),
    "documentfolders": _schema(("ID", L), ("CatID", S), ("FacilityName", S), ("Name", S), ("DelFlag", I)),
    "referral": _schema(
        ("ReferralId", L), ("patientID", L), ("refFrom", L), ("RefTo", L), ("refFromName", S),
        ("refToName", S), ("status", S), ("date", T), ("reason", S), ("fromfacility", L), ("ToFacility", L),
        ("speciality", L), ("visitsAllowed", I), ("visitsUsed", I), ("priority", I), ("apptDate", T),
        ("modifiedDate", T), ("deleteFlag", I)),
    "referralstatus": _schema(("id", L), ("status", S)),
    "edi_speciality": _schema(("Id", L), ("Speciality", S), ("deleteFlag", I)),
})

OPTIONAL_SCHEMAS["enc_ins_claimdata"] = _schema(("encId", L), ("insId", L), ("displayIndex", I))
