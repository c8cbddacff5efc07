"""Payload loading, flattening, reconciliation, catalog profiling, rule
comparison and candidate scoring on small hand-built documents.  The
documents are made up for the test."""

import json

from pyspark.sql import functions as F

from carespan.plans import payloads


def docs(spark, resource, items, key="id"):
    rows = [(resource, str(d[key]), json.dumps(d)) for d in items]
    return spark.createDataFrame(rows, "resource string, entityId string, document string")


def test_read_payloads_accepts_object_and_array_roots(spark, tmp_path):
    folder = tmp_path / "capture"
    folder.mkdir()
    (folder / "a.json").write_text(json.dumps({"id": 1, "x": "a"}) + "\n"
                                   + json.dumps([{"id": 2, "x": "b"}, {"id": 3, "x": "c"}]) + "\n"
                                   + "not json\n")
    df = payloads.read_payloads(spark, str(folder), "things", "id")
    rows = df.collect()
    got = sorted((r.entityId, json.loads(r.document)["x"]) for r in rows if r.document)
    assert got == [("1", "a"), ("2", "b"), ("3", "c")]
    assert [r.broken for r in rows if not r.document] == ["not json"]
    assert {r.broken for r in rows if r.document} == {None}


def test_payloads_over_several_lines(spark, tmp_path):
    documents = [{"id": i, "x": [i, {"y": None}]} for i in range(5)]
    (tmp_path / "a.txt").write_text("\n---\n".join([*(json.dumps(d, indent=2) for d in documents), '{\n"id": 9', "\n"]))
    rows = payloads.read_payloads(spark, str(tmp_path), "things", "id", "\n---\n").collect()
    assert [json.loads(r.document) for r in rows if r.document] == documents
    assert [r.broken for r in rows if not r.document] == ['{\n"id": 9']


def test_flatten_paths_types_and_leaves(spark):
    d = docs(spark, "r", [{"id": 7, "a": {"b": [1, {"c": None}], "e": {}}, "f": True, "g": 1.5, "h": []}])
    rows = {r.path: (r.jsonType, r.value) for r in payloads.flatten_documents(d).collect()}
    assert rows == {
        "id": ("integer", "7"), "a.b[0]": ("integer", "1"), "a.b[1].c": ("null", "null"),
        "a.e": ("object", "{}"), "f": ("boolean", "true"), "g": ("number", "1.5"), "h": ("array", "[]"),
    }


def test_reconcile_outcomes_and_coverage(spark):
    actual = docs(spark, "r", [{"id": 1, "same": "x", "val": "a", "typ": 20, "only_actual": 1}])
    expected = docs(spark, "r", [{"id": 1, "same": "x", "val": "b", "typ": "20", "only_expected": 2}])
    diffs = {r.path: r.outcome for r in payloads.reconcile_payloads(actual, expected).collect()}
    assert diffs == {"id": "match", "same": "match", "val": "value_mismatch", "typ": "type_mismatch",
                     "only_actual": "extra", "only_expected": "missing"}
    cov = {r.outcome: (r.fields, r.share) for r in
           payloads.field_coverage(payloads.reconcile_payloads(actual, expected)).collect()}
    assert cov["match"] == (2, round(2 / 6, 4))
    assert sum(v[0] for v in cov.values()) == 6


def code_values(profile):
    """Codes of every field, most frequent first; None where a field has none."""
    found = {}
    for r in sorted(profile.collect(), key=lambda r: (-(r.codeCount or 0), r.codeValue or "")):
        found.setdefault(r.field, []).append(r.codeValue)
    return {field: None if codes == [None] else codes for field, codes in found.items()}


def test_profile_payloads_catalog(spark):
    d = docs(spark, "r", [{"id": i, "code": "A" if i % 2 else "B", "note": "" if i < 3 else f"n{i}",
                           "items": [{"k": i}]} for i in range(1, 21)])
    profile = payloads.profile_payloads(d)
    prof, codes = {r.field: r for r in profile.collect()}, code_values(profile)
    assert codes["code"] == ['"A"', '"B"'] and prof["code"].codeCount == 10
    assert prof["code"].jsonTypes == ["string"]
    assert prof["note"].emptyRate == round(2 / 20, 4)
    assert codes["note"] is None
    assert prof["items[*].k"].documents == 20


def test_compare_rules_and_scores(spark):
    df = spark.createDataFrame([(1, "a", "A"), (2, "b", "b"), (3, None, None)], "k long, x string, y string")
    side = payloads.compare_rules(df, "k", {"upper": (F.col("x"), F.col("y"))})
    summary = payloads.summarize_rules(side).collect()[0]
    assert (summary.rows, summary.changedRows) == (3, 1)
    expected = spark.createDataFrame([(1, "A"), (2, "b"), (3, None)], "k long, value string").withColumn("field", F.lit("f"))
    scores = {r.candidate: r for r in payloads.score_candidates(expected, df, "k", ["x", "y"]).collect()}
    assert scores["y"].matches == 3 and scores["y"].rank == 1
    assert scores["x"].matches == 2


def test_deep_documents_and_many_codes_lose_nothing(spark):
    deep = "v"
    for _ in range(10):
        deep = [{"a": deep}]
    rows = docs(spark, "r", [{"id": i, "code": f"c{i % 50:02}", "quote": 'a "[{" b', "deep": deep} for i in range(200)])
    found = {r.path: r.value for r in payloads.flatten_documents(rows.where("entityId = '3'")).collect()}
    assert found["deep" + "[0].a" * 10] == '"v"' and len(found) == 4
    codes = code_values(payloads.profile_payloads(rows))
    assert codes["code"] == [f'"c{i:02}"' for i in range(50)] and codes["id"] is None


def test_long_code_lists_are_whole(spark):
    rows = docs(spark, "r", [{"id": i, "code": f"c{i % 1500:04}"} for i in range(3000)])
    assert code_values(payloads.profile_payloads(rows))["code"] == [f'"c{i:04}"' for i in range(1500)]


def test_latest_readable_capture_wins(spark):
    rows = [(1, "r", 5, '{"a": 1}'), (2, "r", 5, '[{"a": 2}]'), (3, "r", 5, '[{"a": 3'), (4, "r", 6, "Gateway timeout"),
            (5, "r", 7, None)]
    captures = spark.createDataFrame(rows, "captureId long, resource string, entityId long, payload string")
    found = {r.entityId: (r.document, r.captures, r.unreadable) for r in payloads.latest_captures(captures).collect()}
    assert found == {"5": ('[{"a":2}]', 3, 1), "6": (None, 1, 1), "7": (None, 1, 1)}


def outcomes(spark, actual, expected):
    diffs = payloads.reconcile_payloads(docs(spark, "r", [{"id": 1, "l": actual}]), docs(spark, "r", [{"id": 1, "l": expected}]))
    return sorted((r.path, r.outcome) for r in diffs.where("path <> 'id'").collect())


def test_inserted_elements_do_not_shift_the_others(spark):
    rows = [{"code": c, "name": n, "tags": ["x", c]} for c, n in (("A", "Ann"), ("B", "Ben"), ("C", "Cy"))]
    new = {"code": "N"}
    matches = [(f"l[{i}].{f}", "match") for i in (1, 2, 3) for f in ("code", "name", "tags[0]", "tags[1]")]
    assert outcomes(spark, rows, [new, *rows]) == sorted([("l[0].code", "missing"), *matches])
    assert outcomes(spark, [new, *rows], rows)[-1] == ("l[3].code", "extra")
    # The same object with one changed field, in another order.
    changed = [{**rows[2], "name": "Cyrus"}, rows[0], {**rows[1], "tags": ["new", "x", "B"]}]
    found = outcomes(spark, changed, rows)
    assert [f for f in found if f[1] != "match"] == [("l[1].tags[2]", "extra"), ("l[2].name", "value_mismatch")]
    assert outcomes(spark, ["a", "b", "a"], ["b", "a", "a"]) == [(f"l[{i}]", "match") for i in range(3)]
    assert outcomes(spark, [], ["b"]) == [("l", "extra"), ("l[0]", "missing")]
