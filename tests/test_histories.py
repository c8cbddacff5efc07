"""History lists on small hand-built tables with orphans, repeated rows,
NULL display indexes, unreadable dates and relatives whose names differ in
case and trailing spaces.  All values are made up for the test."""

import datetime as dt

from carespan.plans import histories

ENC = [(1, 10, dt.datetime(2024, 5, 1)), (2, 10, dt.datetime(2025, 1, 2)), (3, 20, None)]


def enc(spark):
    return spark.createDataFrame(ENC, "encounterID long, patientID long, date timestamp_ntz")


def items(spark):
    return spark.createDataFrame([(100, "Asthma", 0), (101, "Deleted", 1), (102, None, None)],
                                 "itemID long, itemName string, deleteFlag int")


def test_hospital_history_keeps_duplicates_in_display_order(spark):
    rows = [(1, 2, "fall", "03/24"), (2, None, "fall", "01/25"), (1, 1, None, None), (1, 1, None, None),
            (9, 1, "orphan", "01/20")]
    h = spark.createDataFrame(rows, "encounterID long, displayIndex int, reason string, date string")
    got = [(r.patientId, r.ordinal, r.reason, r.hospDate) for r in
           histories.hospital_history(h, enc(spark)).orderBy("patientId", "ordinal").collect()]
    assert got == [(10, 1, "", ""), (10, 2, "", ""), (10, 3, "fall", "03/24"), (10, 4, "fall", "01/25")]


def test_surgical_history_collapses_copies_newest_first(spark):
    rows = [(1, "knee", "5/2019"), (2, "knee", "5/2019"), (2, "hip", "2021"), (1, "eye", "someday"),
            (3, None, None)]
    s = spark.createDataFrame(rows, "encounterID long, reason string, date string")
    got = [(r.patientId, r.surgicalReason, r.surgicalDate) for r in
           histories.surgical_history(s, enc(spark)).orderBy("patientId", "ordinal").collect()]
    assert got == [(10, "hip", "2021"), (10, "knee", "5/2019"), (10, "eye", "someday"), (20, "", "")]


def test_gyn_and_ob_history_symptoms_and_order(spark):
    gyn = spark.createDataFrame([(1, 100, "n1", 1, 0), (2, 101, None, None, 1), (2, 101, None, None, 1)],
                                "encounterId long, itemId long, Notes string, hxFlag int, denyFlag int")
    got = [(r.date, r.symptom, r.notes, r.hxFlag, r.denyFlag) for r in
           histories.gyn_history(gyn, enc(spark), items(spark)).orderBy("ordinal").collect()]
    assert got == [("01/02/2025", "", "", None, "1"), ("05/01/2024", "Asthma", "n1", "1", "0")]
    ob = spark.createDataFrame([(1, 100, "a"), (2, 101, "b"), (3, 555, None)],
                               "encounterId long, itemId long, Notes string")
    labels = spark.createDataFrame([(101, "LABEL-101"), (555, "LABEL-555")], "itemId long, NAME string")
    got = {(r.patientId, r.symptom, r.notes) for r in
           histories.ob_history(ob, labels, enc(spark), items(spark)).collect()}
    assert got == {(10, "Asthma", "a"), (10, "LABEL-101", "b"), (20, "LABEL-555", "")}


def test_family_sentences_match_relatives_case_blind(spark):
    data = spark.createDataFrame([(1, "Mother", "Alive", "70"), (1, "Father", "", None), (2, "Mother", "Alive", "70")],
                                 "encounterID long, name string, status string, age string")
    fam = spark.createDataFrame([(1, "MOTHER ", 100), (1, "mother", 102), (2, "Mother", 101)],
                                "encounterID long, name string, itemID long")
    got = [r.itemValue for r in
           histories.family_history(data, fam, enc(spark), items(spark)).orderBy("ordinal").collect()]
    assert got == ["Father", "Mother: Alive 70 yrs", "Mother: Alive 70 yrs, Asthma"]
