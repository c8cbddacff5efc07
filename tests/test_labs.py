"""Lab orders and reports on small hand-built tables.  All values are made
up for the test."""

import datetime as dt

from carespan.plans import labs
from carespan.sources.schemas import OPTIONAL_SCHEMAS, SOURCE_SCHEMAS


def table(spark, name, rows):
    schema = SOURCE_SCHEMAS.get(name) or OPTIONAL_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def fixtures(spark):
    t = {
        "enc": table(spark, "enc", [{"encounterID": 1, "patientID": 10, "doctorID": 5, "deleteFlag": 0,
                                     "date": dt.datetime(2025, 1, 2)},
                                    {"encounterID": 2, "patientID": 10, "doctorID": 5, "deleteFlag": 1}]),
        "patients": table(spark, "patients", [{"pid": 10, "ControlNo": 77}]),
        "users": table(spark, "users", [{"uid": 10, "ulname": "Doe", "ufname": "Jo", "dob": "1/2/2000",
                                          "uminitial": "K", "suffix": "Jr", "webenabled": 1}]),
        "itemdict": table(spark, "itemdict", [
            {"itemID": 900, "itemName": "Panel", "parentID": 0, "deleteFlag": 0},
            {"itemID": 901, "itemName": "B test", "parentID": 900, "displayIndex": 2},
            {"itemID": 902, "itemName": "A test", "parentID": 900, "displayIndex": 1},
            {"itemID": 903, "itemName": "gone", "parentID": 900, "displayIndex": 0, "deleteFlag": 1}]),
        "edi_facilities": table(spark, "edi_facilities", [{"Id": 3, "Name": "Lab", "code": "L", "DeleteFlag": 0}]),
        "labdata": table(spark, "labdata", [
            {"ReportId": 50, "EncounterId": 1, "ItemId": 900, "tolabid": 3, "transDate": dt.datetime(1900, 1, 1),
             "result": "done", "ResultDate": dt.datetime(2025, 1, 5), "assignedToId": 0},
            {"ReportId": 51, "EncounterId": 2, "ItemId": 900},
            {"ReportId": 52, "EncounterId": 1, "ItemId": 900, "deleteFlag": 1}]),
        "assessment_lab_history": table(spark, "assessment_lab_history", [
            {"LabId": 50, "encounterId": 1, "AsmtId": 902, "icdCode": "X1"},
            {"LabId": 50, "encounterId": 1, "AsmtId": 901, "delFlag": 1}]),
        "labdataex": table(spark, "labdataex", []),
        "bodysites": table(spark, "bodysites", []),
        "config": table(spark, "config", [{"name": "QuestBiDir", "value": "on"}, {"name": "Other", "value": "x"}]),
        "labdatadetail": table(spark, "labdatadetail", [{"ReportId": 50, "PropId": 901, "Value": "7", "flag": "H"}]),
        "labdatadetailrefrange": table(spark, "labdatadetailrefrange", [{"reportid": 50, "itemid": 902, "range": "1-2"}]),
    }
    return t


def test_orders_and_reports(spark):
    t = fixtures(spark)
    orders = labs.lab_orders(t["labdata"], t["enc"], t["patients"], t["users"], t["itemdict"],
                             t["edi_facilities"], t["assessment_lab_history"], t["labdataex"], t["bodysites"],
                             t["config"])
    rows = labs.lab_order_rows(orders).collect()
    assert [r.reportId for r in rows] == [50]
    order = rows[0]
    assert (order.labdate, order.collDate, order.facilityName, order.name) == ("2025-01-02", "0000-00-00", "Lab", "Panel")
    assert (order.lastName, order.firstName, order.middleInitial, order.suffix) == ("Doe", "Jo", "K", "Jr")
    assert (order.PatientNamewithsuffix, order.patdata_PatientName, order.WebEnabled) == ("Doe, Jo", "Doe, Jo Jr", "true")
    assert [a.Code for a in order.AssessmentsJSONArray] == ["X1"]
    assert [x.name for x in order.LabAttributeNamesJSONArray] == ["A test", "B test"]
    assert [(s.Name, s.Value) for s in order.ItemKeysJSONArray] == [("QuestBiDir", "on")]
    report = labs.lab_reports(orders, t["labdata"], t["enc"], t["itemdict"], t["labdatadetail"],
                              t["labdatadetailrefrange"]).collect()[0]
    props = [(d.properties.property.itemName, d.properties.property.value, d.properties.property.flag,
              d.properties.property.range) for d in report.LabDataDetailJSONArray]
    assert props == [("A test", "", "", "1-2"), ("B test", "7", "H", "")]
    assert (report.result, report.ResultDate) == ("done", "2025-01-05")
    same = {c: report[c] for c in order.asDict()}
    assert same == order.asDict()
