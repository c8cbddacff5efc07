"""Licences, quality, toxicity, page text and vectors on small tables."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carespan.llm.html_text import extract_text, main_text
from carespan.llm.license_rules import license_rules
from carespan.llm.licenses import PHRASES, scan_licenses
from carespan.llm.nearest import best_matches
from carespan.llm.quality import judge_documents
from carespan.llm.toxicity import fit_toxicity, score_toxicity

from .conftest import SCHEMA, sentence


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in enumerate(texts)], SCHEMA)


# Licences

LICENSED = [
    "Released under the MIT License. Under the MIT license!", "Apache License, Version 2.0; CC-BY-NC cc by nc",
    "Licensed under the GNU General Public License, version 3.", "mitigate underthe mitlicense",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "This work is under CC BY-SA 4.0", "LİCENSE under the mit licenseé", "cc by nc nd",
]


def phrase_places(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [i for i in range(len(words)) for p in PHRASES if words[i:i + len(p.split())] == p.split()]
    return len(words), places


def test_phrases_are_found_at_their_words(spark, odd_texts, no_docs):
    texts = [t for _, t in odd_texts] + LICENSED
    rows = {r["doc_id"]: r for r in scan_licenses(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert (rows[i]["n_words"], [p["first"] for p in rows[i]["phrases"]]) == phrase_places(text)
    assert scan_licenses(no_docs).count() == 0


def test_longer_and_surer_detections_suppress_those_inside(spark):
    rows = {r["doc_id"]: [d["label"] for d in r["detections"]]
            for r in scan_licenses(documents(spark, LICENSED)).collect()}
    assert set(rows[0]) == {"mit"} and set(rows[2]) == {"gpl-3"} and rows[4] == ["mit"]
    assert set(rows[5]) == {"cc-by-sa"} and set(rows[7]) == {"cc-by-nc-nd"} and rows[3] == []


def test_rules_are_many_and_ordered():
    rules = license_rules()
    assert len(rules) > 200
    assert [r.priority for r in rules] == sorted((r.priority for r in rules), reverse=True)
    for rule in rules:
        re.compile(rule.pattern)


def matches(pattern) -> list[str]:
    """Every text that a rule's pattern can match."""
    texts = [""]
    for kind, value in pattern:
        kind = str(kind)
        if kind == "LITERAL":
            more = [chr(value)]
        elif kind == "IN":
            more = [chr(c) for k, v in value for c in (range(v[0], v[1] + 1) if str(k) == "RANGE" else [v])]
        elif kind == "BRANCH":
            more = [t for branch in value[1] for t in matches(branch)]
        elif kind == "SUBPATTERN":
            more = matches(value[3])
        else:
            assert kind == "MAX_REPEAT" and value[:2] == (0, 1)
            more = ["", *matches(value[2])]
        texts = [a + b for a in texts for b in more]
    return texts


def test_every_rule_finds_a_text_that_holds_nothing_else(spark):
    texts = ["Released under the MPL 2.0", "under Apache 2.0", "under the BSD 3-Clause", "Expat license", "It runs under X11."]
    for rule in license_rules():
        found = matches(re._parser.parse(rule.pattern))
        assert all(rule.keyword in f" {t} " and rule.sign in f" {t} " for t in found), rule
        texts += [min(found, key=len), max(found, key=len)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r["doc_id"]: {d["label"] for d in r["detections"]} for r in scan_licenses(docs).collect()}
    assert [rows[i] for i in range(5)] == [{"mpl-2"}, {"apache-2"}, {"bsd-3-clause"}, {"mit"}, set()]
    assert [t for i, t in enumerate(texts) if not rows[i]] == ["It runs under X11."]


# Quality

def counted(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines, copies = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in lines
            lines.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_quality_counts_equal_a_plain_count(spark, odd_texts, no_docs):
    rng = random.Random(4)
    texts = [t for _, t in odd_texts]
    for _ in range(40):
        lines = [sentence(rng, rng.randint(0, 12)) for _ in range(6)]
        texts.append("\n".join(rng.choices([*lines, "", " ", "a|b # c"], k=15)))
    rows = {r["doc_id"]: tuple(r)[1:7] for r in judge_documents(documents(spark, texts)).collect()}
    assert rows == {i: counted(t) for i, t in enumerate(texts)}
    assert judge_documents(no_docs).count() == 0


def test_bad_lines_go_and_texts_that_lose_much_are_rejected(spark):
    rng = random.Random(5)
    good = [sentence(rng, 15) + "." for _ in range(5)]
    junk = " ".join(w + "###" for w in sentence(rng, 15).split())
    texts = ["\n".join([*good, "Home | News | Sport | Shop", "All rights reserved."]),
             "\n".join([*good[:2], junk, junk[::-1]]), "\n".join(good)]
    rows = {r["doc_id"]: (r["kept"], r["cleaned"]) for r in judge_documents(documents(spark, texts)).collect()}
    assert rows[0] == (True, "\n".join(good)) and not rows[1][0] and rows[2] == (True, texts[2])


def test_sentences_that_begin_like_boilerplate_stay(spark):
    good = ["Log in to the server and restart the worker.", "Privacy policy research has grown a lot.",
            "Read more books and you will write better ones.", "Share this with the people who need it most.",
            "Click here to see how the valve behaves under load.", "The route is Rome > Milan > Turin > Paris",
            "cat names | sort > sorted", "Skip to main content of the lecture and note what the speaker says first",
            "Follow us on the way through the valley and over the pass.", "He paused... and then he said no more of it."]
    bad = ["Log in", "Read more...", "Privacy Policy", "Share this article", "Click here to subscribe.", "Log in to comment",
           "Skip to content", "Home > Shoes > Running shoes > Sale", "Home | About us | News | Contact",
           "The mayor said on Monday that… Read more", "© 2021 The Company Ltd. All rights reserved."]
    row, = judge_documents(documents(spark, ["\n".join([*good, *bad])])).collect()
    assert row["cleaned"].split("\n") == good


# Toxicity

def test_toxicity_finds_held_out_texts(spark, odd_docs, no_docs):
    """The marked words are made up and stand for insults."""
    rng = random.Random(6)
    rows = []
    for i in range(900):
        words = sentence(rng, 60).split()
        if i % 3 == 0:
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(["zurgon", "plimbat", "grakkel"]) + rng.choice(["", "s", "en"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    labels = docs.select("doc_id", "toxic").where("doc_id < 600").unionAll(
        spark.createDataFrame([(None, 1), (5, None)], "doc_id bigint, toxic int"))
    for most in (300, 10_000):  # also with more labels than are used
        weights = fit_toxicity(docs, labels, most)
        scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, weights).collect()}
        for label in (0, 1):
            right = [(scores[i] >= 0.3) == label for i, _, toxic in rows[600:] if toxic == label]
            assert sum(right) / len(right) > 0.95
    odd = [r["score"] for r in score_toxicity(odd_docs, weights).collect()]
    assert len(odd) == odd_docs.count() and all(0 <= s <= 1 for s in odd)
    assert fit_toxicity(no_docs, labels) == {} and score_toxicity(no_docs, weights).count() == 0


# Pages

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
<div id="cookie-notice">We use cookies to give you the best experience on this site and on others.</div>
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">Menu</a></ul></nav>
<div class="text"><h2>Heading</h2><p>The first <b>long</b> paragraph is about the things that are
 of interest &amp; worth&nbsp;reading.<p>Short one.<script>var a = "<p>no</p>";</script>
<p>The last paragraph has all of the words that one would expect to be in a text of this kind.</div>
<div class="comments"><p>This is what I think of it, and it is as long as a paragraph of the text.</div>
<footer>Short end</footer></body>"""

ARTICLE = """<body><p>This is a long paragraph outside of the article, and it is of no use to the reader of it.</p>
<article><header><h1>Xyzzy</h1></header><p>Qwrt plgh zxcv.</p><aside>Aside</aside><form>Form</form>
<p>One<br>two &lt;three&gt;</p></article>"""


def test_main_text():
    assert main_text(PAGE).split("\n\n") == [
        "Heading", "The first long paragraph is about the things that are of interest & worth reading.",
        "Short one.", "The last paragraph has all of the words that one would expect to be in a text of this kind."]
    assert main_text(ARTICLE) == "Xyzzy\n\nQwrt plgh zxcv.\n\nOne two <three>"


def test_skipped_elements_at_the_start_of_a_paragraph():
    text = "The text of this paragraph is long enough to be told from the rest of the page by its words."
    for start in ("<button>Share</button> ", "<script>var a;</script>", "<style>p{}</style>", '<span class="ad">Buy</span> '):
        assert main_text(f"<body><p>{start}{text}</p><p>{text}</p></body>") == f"{text}\n\n{text}"


@pytest.mark.parametrize("start, end", [
    ('<div class="layout has-sidebar">', "</div>"), ('<article class="post no-comments">', "</article>"),
    ('<div class="widget">', "</div>"), ('<div class="sidebar"><article>', "</article></div>"),
    ('<article class="related">', "</article>"), ('<div id="comments">', "</div>")])
def test_names_alone_do_not_skip_the_article(start, end):
    text = "The text of this paragraph is long enough to be told from the rest of the page by its words."
    comment = f'<div class="comments"><article class="comment"><p>{text} {text} {text}</p></article></div>'
    assert main_text(f"<body>{start}<p>{text}</p><p>{text}</p>{end}</body>") == f"{text}\n\n{text}"
    if "id=" not in start:
        assert main_text(f"<body>{start}<p>{text}</p>{end}{comment}</body>") == text


@pytest.mark.parametrize("text", [
    "Сегодня утром в городе открылась новая библиотека, и первые читатели пришли ещё до рассвета.",
    "今朝、市内に新しい図書館が開館し、最初の利用者は夜明け前からやって来ました。",
    "A nova biblioteca abriu hoje de manhã na cidade, e os primeiros leitores chegaram antes do amanhecer.",
    "It rains."])
def test_pages_without_article_in_any_language(text):
    menu = '<div><a href="/a">Aaa bbb ccc</a> <a href="/b">Ddd eee fff</a></div>'
    assert main_text(f"<body>{menu}<h1>X</h1><p>{text}</p><p>{text}</p>{menu}<footer>{text}</footer></body>") == f"X\n\n{text}\n\n{text}"


def test_page_time_grows_with_the_page():
    def seconds(size):
        html = "<div><span>" * size + "</b></i>" * size + "<p>x</p>" * size
        start = time.process_time()
        main_text(html)
        return time.process_time() - start

    assert seconds(40_000) < 6 * max(seconds(20_000), 0.05)


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, None), (2, "v", "", ""),
            (3, "w", "<article><p>" + "a b " * 50_000, "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = extract_text(pages).collect()
    assert Counter(r["page_id"] for r in found) == Counter([1, 1, None, 2, 3])
    assert {r["page_id"]: len(r["text"]) for r in found}[3] == 199_999
    assert extract_text(pages.limit(0)).count() == 0


# Vectors

@pytest.mark.parametrize("width", [1, 7, 64])
def test_best_matches_equal_brute_force(spark, width):
    rng = random.Random(width)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(width)], 1) for i in range(400)]
    rows += [(400 + i, rows[i % 3][1], 1) for i in range(60)]  # many equal vectors
    odd = [(900, None, 1), (910, [None] * width, 1), (920, [math.nan] * width, 1),
           (930, [math.inf] * width, 1), (None, rows[0][1], 1), (940, [], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, score int")
    whole = {r[0]: [math.floor(256 * x) for x in r[1]] for r in vectors.limit(460).select("vec_id", "embedding").collect()}
    expected = []
    for query in range(0, 460, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    found = best_matches(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected
    assert best_matches(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_repeated_rows_take_one_place(spark):
    rows = [(0, [1.0, 0.0])] * 2 + [(1, [9.0, 0.0])] * 5 + [(i, [10.0 - i, 1.0]) for i in range(2, 9)]
    found = best_matches(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") == 0)
    assert sorted((r["rank"], r["vec_id"]) for r in found.collect()) == [(i, i) for i in range(1, 6)]
