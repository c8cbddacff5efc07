"""Capture files: large ones are cut over tasks, broken captures are reported."""

import json

import pytest

from carespan.sources.captures import read_capture_files, root_type


@pytest.mark.parametrize("text, kind", [
    ('{"a": 1}', "object"), (" [\n]\r\n", "array"), ('{"a": 1} x', "broken"), ("12", "broken"), ('"x"', "broken"),
    ("[NaN]", "broken"), ("[01]", "broken"), ("{'a': 1}", "broken"), ('["\t"]', "broken"), ("", "broken"), (None, "broken"),
    ("[" + "9" * 5000 + "]", "array"), ("[" * 100_000, "broken"), ('{"a": 1, "a": 2}', "object")])
def test_root_types(text, kind):
    assert root_type(text) == kind


def test_files_are_cut_at_captures(spark, tmp_path):
    # Made-up answers; every third one is cut off or an error message.
    answers = [json.dumps({"id": i, "list": [{"x": "é" * (i % 50)}] * 3}, indent=2, ensure_ascii=False) for i in range(600)]
    answers[::3] = ['{\n  "open": ["', "\n\nError 500 }]\n", '"', "{}{}"] * 50
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "captures.txt").write_text("".join(
        json.dumps({"captureId": i, "resource": "things", "entityId": i % 7}) + f"\n{text}\n=== end\n"
        for i, text in enumerate(answers)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = read_capture_files(spark, str(tmp_path), "=== end")
        assert found.rdd.getNumPartitions() > 5
        rows = sorted(map(tuple, found.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert rows == [(i, "things", i % 7, "object" if i % 3 else "broken", text) for i, text in enumerate(answers)]
