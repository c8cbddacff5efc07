"""Rules on what columns hold, on the regular tables with some rules of the test's own."""

from carespan.plans.field_rules import CODE_RULES, breaking_values, rule_report, undocumented_codes
from carespan.sources.tables import Tables
from conftest import duck


def test_a_new_rule_is_a_new_row(spark, sf0001):
    tables = Tables(spark, sf0001)
    before = {(r.tableName, r.columnName, r.code): r.rows for r in undocumented_codes(tables).collect()}
    assert ("enc", "STATUS", "CHK") in before
    after = {(r.tableName, r.columnName, r.code): r.rows
             for r in undocumented_codes(tables, [*CODE_RULES, ("enc", "STATUS", "code", "CHK")]).collect()}
    assert after == {key: rows for key, rows in before.items() if key != ("enc", "STATUS", "CHK")}


def test_patterns_types_and_references(spark, sf0001):
    rules = [("doctors", "NPI", "pattern", r"\d{10}"), ("insurancedetail", "copays", "type", "decimal(10,2)"),
             ("enc", "patientID", "reference", "patients.pid"), ("users", "uid", "pattern", r"\d+")]
    found = {(r.columnName, r.rule): r.rows for r in rule_report(Tables(spark, sf0001), rules).collect()}
    con = duck(sf0001)

    def count(query):
        return con.execute(f"SELECT count(*) FROM {query}").fetchone()[0]

    assert found == {
        ("NPI", "pattern"): count("doctors WHERE trim(NPI) <> '' AND NOT regexp_full_match(rtrim(NPI), '\\d{10}')"),
        ("copays", "type"): count("insurancedetail WHERE trim(copays) <> '' AND try_cast(trim(copays) AS DECIMAL(10,2)) IS NULL"),
        ("patientID", "reference"): count("enc WHERE patientID <> 0 AND patientID NOT IN (SELECT pid FROM patients)"),
        ("uid", "pattern"): 0}
    assert breaking_values(Tables(spark, sf0001), rules[:1]).columns == ["tableName", "columnName", "rule", "value", "rows"]
