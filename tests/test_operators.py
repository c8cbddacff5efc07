"""Table operators on small hand-built inputs, compared with brute force."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carespan.operators import calendar, filters, joins, nesting, ranking


def test_lookup_spread_is_exact_for_unset_and_null_keys(spark):
    facts = spark.createDataFrame([(i, k) for i, k in enumerate([0, 0, 0, None, 1, 2, 0, None])],
                                  "id long, k long")
    dim = spark.createDataFrame([(0, "zero"), (1, "one")], "k long, name string")
    got = sorted((r.id, r.name) for r in joins.lookup_spread(facts, dim, "k", buckets=4).collect())
    want = sorted((r.id, r.name) for r in facts.join(dim, "k", "left").collect())
    assert got == want and len(got) == 8


def test_filters(spark):
    df = spark.createDataFrame([(1, "CANC", 0), (2, "can", None), (3, None, 1), (4, "Pen", 0)],
                               "id long, s string, flag int")
    assert [r.id for r in filters.match_pattern(df, "s", ["canc%"]).collect()] == [1]
    assert sorted(r.id for r in filters.match_pattern(df, "s", ["canc%"], negate=True).collect()) == [2, 4]
    assert sorted(r.id for r in filters.filter_in(df, "s", ["Pen", "can"]).collect()) == [2, 4]
    assert sorted(r.id for r in filters.live(df, "flag").collect()) == [1, 2, 4]
    assert sorted(r.id for r in filters.live(df, "flag", null_is_live=False).collect()) == [1, 4]
    out = filters.project_contract(df, [("id", "id", "string"), ("note", None, "string"),
                                        ("flagged", F.col("flag") == 1, "boolean")])
    assert out.dtypes == [("id", "string"), ("note", "string"), ("flagged", "boolean")]


def test_role_composite_computed_and_blank_safe_joins(spark):
    people = spark.createDataFrame([(1, "Ann"), (2, "Bo")], "uid long, name string")
    visits = spark.createDataFrame([(10, 1, 2), (11, 0, 1)], "vid long, patient long, doctor long")
    roles = joins.lookup_roles(visits, people, "uid", {"patient": "pt", "doctor": "dr"}, ["name"])
    assert sorted((r.vid, r.pt_name, r.dr_name) for r in roles.collect()) == [(10, "Ann", "Bo"), (11, None, "Ann")]
    kids = spark.createDataFrame([(10, "a", 1), (10, "a", 2)], "vid long, tag string, x long")
    assert joins.join_composite(visits.withColumn("tag", F.lit("a")), kids, ["vid", "tag"]).count() == 3
    text = spark.createDataFrame([(1, " 2 "), (2, "x")], "id long, ref string")
    comp = joins.lookup_computed(text, people, F.trim("ref").try_cast("bigint"), "uid")
    assert sorted((r.id, r.name) for r in comp.collect()) == [(1, "Bo"), (2, None)]
    slots = spark.createDataFrame([(1, None), (2, "FU")], "s long, vt string")
    books = spark.createDataFrame([("", 5), ("fu ", 6)], "vt string, n long")
    blank = joins.join_blank_safe(slots, books, ["vt"], ["vt"])
    assert sorted((r.s, r.n) for r in blank.collect()) == [(1, 5), (2, 6)]


def test_latest_child_primary_row_and_children(spark):
    parent = spark.createDataFrame([(1,), (2,)], "p long")
    child = spark.createDataFrame([(1, 5, "a"), (1, 9, "b"), (1, 9, "c")], "p long, seq long, v string")
    latest = joins.latest_child(parent, child, "p", [F.col("seq"), F.col("v")], ["v"])
    assert sorted((r.p, r.v) for r in latest.collect()) == [(1, "c"), (2, None)]
    pol = spark.createDataFrame([(1, 1, 30, "x"), (1, 1, 20, "y"), (1, 2, 10, "z")], "p long, seq int, id long, v string")
    prim = joins.primary_row(parent, pol, "p", "seq", "id", ["id", "v"])
    assert sorted((r.p, r.id, r.v) for r in prim.collect()) == [(1, 20, "y"), (2, None, None)]
    items = spark.createDataFrame([(7, 71), (7, 72)], "parentID long, itemID long")
    panels = spark.createDataFrame([(1, 7), (2, 8)], "o long, panel long")
    assert joins.expand_children(panels, items, "panel").count() == 2


def test_nesting(spark):
    child = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (1, None, "z")], "p long, o int, v string")
    arr = nesting.nest_array(child, ["p"], F.col("v"), [F.col("o")], "vs").collect()[0]
    assert arr.vs == ["z", "a", "b"]
    parent = spark.createDataFrame([(1,), (2,)], "p long")
    obj = nesting.nest_object(parent, child.filter("o = 1"), "p", [F.col("v")], "item")
    assert sorted((r.p, r.item.v if r.item else None) for r in obj.collect()) == [(1, "a"), (2, None)]
    doc = nesting.wrap_envelope(child, "p", "items", F.struct("v"), [F.col("o")]).collect()[0]
    assert doc.document == '{"p":1,"items":[{"v":"z"},{"v":"a"},{"v":"b"}]}'


def test_calendar_and_top_n(spark):
    days = calendar.date_spine(spark, dt.date(2026, 4, 6), dt.date(2026, 4, 12)).collect()
    assert [d.weekday for d in days] == [1, 2, 3, 4, 5, 6, 7]
    with pytest.raises(ValueError):
        calendar.date_spine(spark, dt.date(2026, 4, 6), dt.date(2026, 4, 5))
    rules = spark.createDataFrame([(1, 3, dt.date(2026, 4, 7), None), (2, 3, dt.date(2026, 4, 9), dt.date(2026, 4, 1))],
                                  "r long, wd int, start date, stop date")
    dated = calendar.expand_weekly(rules, calendar.date_spine(spark, dt.date(2026, 4, 6), dt.date(2026, 4, 19)),
                                   "wd", "start", "stop")
    assert sorted((r.r, str(r.day)) for r in dated.collect()) == [(1, "2026-04-08"), (1, "2026-04-15")]
    df = spark.createDataFrame([(g, i) for g in range(3) for i in range(10)], "g long, i long")
    top = ranking.top_n_per_group(df, "g", [F.desc("i")], 2)
    assert sorted((r.g, r.i, r.rank) for r in top.collect()) == [(g, i, 10 - i) for g in range(3) for i in (8, 9)]


def test_first_per_group_partition_count_and_flags(spark):
    from carespan.functions import flags

    df = spark.createDataFrame([(1, 5, "a"), (1, 2, "b"), (2, None, "c"), (2, 7, "d")], "g long, o long, v string")
    first = {r.g: r.v for r in ranking.first_per_group(df, ["g"], [F.col("o")], ["v"]).collect()}
    assert first == {1: "b", 2: "c"}
    counted = {(r.g, r.v): r.groupRows for r in ranking.partition_count(df, ["g"]).collect()}
    assert set(counted.values()) == {2}
    f = spark.createDataFrame([(0,), (1,), (None,), (3,)], "x int")
    got = [(r.a, r.b, r.c, r.d) for r in f.select(
        flags.true_false_text("x").alias("a"), flags.one_or_blank("x").alias("b"),
        flags.zero_as_blank("x").alias("c"), flags.flag_text("x").alias("d")).collect()]
    assert got == [("true", "", "", "0"), ("false", "1", "1", "1"), ("true", "", "", "0"), ("false", "", "3", "3")]


def test_page_offsets_per_group_and_global(spark):
    df = spark.createDataFrame([(g, i) for g in range(2) for i in range(25)], "g long, i long")
    second = ranking.page(df, [F.col("i")], 10, 10, per="g")
    assert sorted((r.g, r.i, r.pageRank) for r in second.collect()) == [
        (g, i, i + 1) for g in range(2) for i in range(10, 20)]
    tail = ranking.page(df, [F.col("g"), F.col("i")], 45, 10)
    assert [(r.g, r.i) for r in tail.orderBy("pageRank").collect()] == [(1, i) for i in range(20, 25)]
