"""Licence scan with ordered signature rules, in DataFrame functions only.

A text is reduced to its words.  Texts that pass a cheap keyword gate are matched
against the rules whose keyword they hold.  Every match is an interval of words;
one that lies within a match of the same or a higher priority is suppressed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespan.llm.license_rules import CONFIDENCE, gates, license_rules

NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases whose places are counted, and the labels they always give.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2",
           "cc by nc": "cc-by-nc"}

SPAN = "struct<first: bigint, last: bigint>"
FIRST, LAST = "\x01", "\x02"  # marks of a match, which no word holds
RUN = 256  # matches handled in one go


def count_blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def find_spans(text: Column, pattern: Column) -> Column:
    """First and last word of every match of a pattern in blank-separated words.

    ``text`` has a blank at either end; a match starts and ends between blanks.
    Both ends of all matches are marked, and the marked words are looked up, so
    the time grows with the text and not with its matches.
    """
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))

    def places(words: Column, is_marked) -> Column:
        return F.array_compact(F.transform(words, lambda word, i: F.when(is_marked(word), i.cast("bigint") - 1)))

    def spans(marked_text: Column) -> Column:
        return bound(F.split(marked_text, " ", -1), lambda words: F.zip_with(
            places(words, lambda word: F.startswith(word, F.lit(FIRST))),
            places(words, lambda word: F.endswith(word, F.lit(LAST))),
            lambda first, last: F.struct(first.alias("first"), last.alias("last"))))

    return bound(F.regexp_replace(text, whole, F.lit(f"{FIRST}$0{LAST}")), lambda marked_text: F.when(
        F.contains(marked_text, F.lit(FIRST)), spans(marked_text)).otherwise(F.array().cast(f"array<{SPAN}>")))


def unsuppressed(matches: Column) -> Column:
    """Matches that lie within no other of the same or a higher priority.

    Sorted by first word, longer ones first, a match is covered exactly if an
    earlier one ends no sooner; so the furthest end so far, for each priority,
    is all that must be known.
    """
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["first"].alias("first"), (-m["last"]).alias("minus_last"), (-m["priority"]).alias("minus_priority"),
        m["label"].alias("label"))))
    reach_type, kind = "array<bigint>", "array<struct<first: bigint, minus_last: bigint, minus_priority: int, label: string>>"
    nothing = F.array_repeat(F.lit(-1).cast("bigint"), len(CONFIDENCE))

    def further(reach, match):
        # An end counts for its own and all lower priorities.
        return F.transform(reach, lambda end, i: F.when(
            i < -match["minus_priority"], F.greatest(end, -match["minus_last"])).otherwise(end))

    def uncovered(run, reach):
        start = F.struct(reach.alias("reach"), F.array().cast(kind).alias("kept"))

        def advance(state, match):
            covered = F.element_at(state["reach"], -match["minus_priority"]) >= -match["minus_last"]
            return F.when(covered, state).otherwise(F.struct(
                further(state["reach"], match).alias("reach"), F.concat(state["kept"], F.array(match)).alias("kept")))

        return F.aggregate(run, start, advance, lambda state: state["kept"])

    def by_runs(runs):
        # How far all matches before each run reach.
        before = F.aggregate(runs, F.array(nothing).cast(f"array<{reach_type}>"), lambda found, run: F.concat(
            found, F.array(F.aggregate(run, F.element_at(found, -1), further))))
        return bound(before, lambda reaches: F.flatten(F.transform(runs, lambda run, i: uncovered(run, reaches[i]))))

    # Lists that grow by one element are copied each time, so they are kept short.
    kept = bound(ordered, lambda matches: bound(F.transform(
        F.sequence(F.lit(0), F.floor(F.size(matches) / RUN).cast("int")),
        lambda i: F.slice(matches, i * RUN + 1, F.lit(RUN))), by_runs))
    return F.transform(kept, lambda m: F.struct(
        m["label"].alias("label"), (-m["minus_priority"]).alias("priority"), m["first"].alias("first_word"),
        (-m["minus_last"]).alias("last_word")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence detections in every text.

    Returns ``doc_id, n_words, phrases`` (places of the counted phrases as first
    and last word), ``phrase_labels, detections`` (label, priority, first and
    last word) for each row, repeated rows included.  The arrays are empty where
    nothing is found or the text is null or empty; other columns are ignored.
    """
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), NO_WORD, " "))
    found = docs.select("doc_id", words.alias("words"))
    folded = F.concat(F.lit(" "), F.lower("words"), F.lit(" "))
    passes = reduce(Column.__or__, [
        F.contains(folded, F.lit(sign)) & reduce(Column.__or__, [F.contains(folded, F.lit(k)) for k in keywords])
        for sign, keywords in gates().items()])
    # Only A to Z are folded where words are compared.
    text = F.when(passes, F.concat(F.lit(" "), F.translate("words", UPPER, LOWER), F.lit(" ")))
    found = found.select(
        "doc_id", F.when(F.col("words") == "", 0).otherwise(count_blanks(F.col("words")) + 1)
        .cast("bigint").alias("n_words"), text.alias("text"))

    rules = F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(r.priority).alias("priority"),
                               F.lit(r.keyword).alias("keyword"), F.lit(r.sign).alias("sign"),
                               F.lit(r.pattern).alias("pattern"))
                      for r in license_rules()])
    likely = F.filter(rules, lambda rule: F.contains(F.col("text"), rule["keyword"])
                      & F.contains(F.col("text"), rule["sign"]))
    matches = F.flatten(F.transform(likely, lambda rule: F.transform(
        find_spans(F.col("text"), rule["pattern"]), lambda span: F.struct(
            span["first"].alias("first"), span["last"].alias("last"), rule["priority"].alias("priority"),
            rule["label"].alias("label")))))
    has_phrase = reduce(Column.__or__, [F.contains(F.col("text"), F.lit(f" {p} ")) for p in PHRASES])
    phrase_labels = F.array_compact(F.array(*[
        F.when(F.contains(F.col("text"), F.lit(f" {phrase} ")), F.lit(label))
        for phrase, label in PHRASES.items()]))
    no_spans = F.array().cast(f"array<{SPAN}>")
    no_matches = F.array().cast("array<struct<first: bigint, last: bigint, priority: int, label: string>>")
    found = found.select(
        "doc_id", "n_words",
        F.when(has_phrase, find_spans(F.col("text"), F.lit("|".join(PHRASES)))).otherwise(no_spans)
        .alias("phrases"),
        F.coalesce(phrase_labels, F.array().cast("array<string>")).alias("phrase_labels"),
        F.when(F.col("text").isNotNull(), matches).otherwise(no_matches).alias("matches"))
    return found.select("doc_id", "n_words", "phrases", "phrase_labels",
                        unsuppressed(F.col("matches")).alias("detections"))


def license_score(detections: Column, phrases: Column) -> Column:
    """Confidence in the surest detection; a counted phrase is as sure as a notice."""
    levels = F.create_map(*[F.lit(x) for item in CONFIDENCE.items() for x in item])
    best = F.array_max(F.transform(detections, lambda d: d["priority"]))
    return F.greatest(F.coalesce(levels[best], F.lit(0.0)),
                      F.when(F.size(phrases) > 0, F.lit(0.9)).otherwise(F.lit(0.0)))
