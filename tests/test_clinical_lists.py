"""Flat clinical lists on small hand-built tables.  All values are made up
for the test."""

import datetime as dt

from carespan.plans import clinical_lists as lists
from carespan.sources.schemas import OPTIONAL_SCHEMAS, SOURCE_SCHEMAS


def table(spark, name, rows):
    schema = SOURCE_SCHEMAS.get(name) or OPTIONAL_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_allergies_labels_type_code_and_order(spark):
    a = table(spark, "allergies", [
        {"patientID": 1, "itemID": 9, "allergytype": 1, "criticality": 5, "displayIndex": None, "type": " 2 "},
        {"patientID": 1, "itemID": 3, "allergytype": 7, "criticality": 1, "displayIndex": 1, "type": "  "}])
    types = table(spark, "allergytypes", [{"id": 1, "type": "Drug"}])
    crit = table(spark, "allergycriticality", [{"id": 1, "TYPE": "High"}])
    got = [(r.ordinal, r.rxId, r.Type, r.AllergyType, r.criticality) for r in
           lists.allergy_lists(a, types, crit).orderBy("ordinal").collect()]
    assert got == [(1, "3", 0, "", "High"), (2, "9", 2, "Drug", "")]


def test_immunizations_fallback_name_and_newest_first(spark):
    imm = table(spark, "immunizations", [
        {"ImmunizationId": 1, "patientId": 5, "ItemId": 100, "givenDate": dt.datetime(2024, 1, 1)},
        {"ImmunizationId": 2, "patientId": 5, "ItemId": 0, "vaccinename": "Flu", "givenDate": dt.datetime(2025, 1, 1)},
        {"ImmunizationId": 3, "patientId": 5, "ItemId": 100, "deleteFlag": 1}])
    items = table(spark, "itemdict", [{"itemID": 100, "itemName": "MMR", "parentID": 0}])
    got = [(r.ordinal, r.Name, r.givenDate, r.DoseNumber) for r in
           lists.immunization_lists(imm, items).orderBy("ordinal").collect()]
    assert got == [(1, "Flu", "01/01/2025", "0"), (2, "MMR", "01/01/2024", "0")]


def test_pharmacy_number_and_live_rows(spark):
    ph = table(spark, "pharmacy", [{"pmcid": 1, "NCPDPID": " 123 "}, {"pmcid": 2, "NCPDPID": "x1"},
                                   {"pmcid": 3, "delFlag": 1}])
    got = {r.Id: (r.NCPDPID, r.Name) for r in lists.pharmacy_directory(ph).collect()}
    assert got == {1: (123, ""), 2: (None, "")}
