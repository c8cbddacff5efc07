"""Line-first cleaning: drop bad lines, then texts that lose too much.

Every line is judged on its own: symbols in place of punctuation, words said over
and over, shouting, menus, boilerplate and teasers that end in a link.  Lines that fail are removed, and a text
that loses more than ``MOST_LOST`` of its words is rejected as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carespan.llm.texts import (ASCII_BLANKS, BASE, Words, all_but, find_words, mix, text_slices,
                                window_hashes)

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent
MOST_LOST = 0.30

# A line fails above these shares of its words.
MOST_SYMBOLS = 0.30
FEW_SYMBOLS = 2  # no line fails for so many
MOST_STUTTER = 0.30
MOST_SHOUTED = 0.50

# Lines that belong to a site, not to a text.  Sentences begin like this too, so few words may follow.
BOILERPLATE = (r"(?i)^\W*(all rights reserved|copyright \W*\d{4}|©|accept (all )?cookies|we use cookies"
               r"|this (web)?site uses cookies|(please )?(enable|turn on) javascript|javascript is (disabled|required))"
               r"(\W+\w+){0,12}\W*$")
BARE_BOILERPLATE = (r"(?i)^\W*(terms of (use|service)|privacy policy|cookie (policy|settings)|share (this|on)"
                    r"|subscribe to our newsletter|sign up for our newsletter|follow us on|skip to (main )?content"
                    r"|click here to|read more|log in|sign in|back to top|lorem ipsum)(\W+\w+){0,2}\W*$")
# Menus: four or more entries of one to three words, which don't end like a sentence.
NAVIGATION = r"^\s*(([^\s|»>•·]+\s*){1,3}[|»>•·]\s*){3,}([^\s|»>•·]+\s*){0,2}([^\s|»>•·]*[^\s|»>•·.!?:;])?\s*$"
# Teasers: lines that break off and lead to another page.
TEASER = r"(?i)(\.\.\.|…|\[…\])\W*(read more|continue reading|more|weiterlesen|mehr|lire la suite|leer más)\W*$"


def per_group(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of values between neighbouring positions of ``first``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[first])


def repeated_words(hashes: np.ndarray, first: np.ndarray, size: int = REPEAT_WORDS) -> np.ndarray:
    """Words of each text inside windows of ``size`` words that it holds twice or more."""
    owner = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    windows = window_hashes(hashes, size)
    start = np.flatnonzero(owner[:len(windows)] == owner[size - 1:]) if len(windows) else []
    if not len(start):
        return np.zeros(len(first) - 1, dtype=np.int64)
    keys = mix(windows[start] + owner[start] * np.uint64(BASE))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.append(same, False) | np.append(False, same)
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(edges, start[order[again]], 1)
    np.add.at(edges, start[order[again]] + size, -1)
    return per_group(np.cumsum(edges[:-1]) > 0, first)


def repeated_lines(lines: pa.Array, has_word: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    whole = find_words(lines, np.ones(256, dtype=bool))
    hashes = np.zeros(len(lines), dtype=np.uint64)
    hashes[whole.owners()] = whole.hashes()
    owner = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = mix(hashes + owner * np.uint64(BASE))[has_word]
    fresh = np.zeros(len(keys), dtype=bool)
    fresh[np.unique(keys, return_index=True)[1]] = True
    repeated = np.zeros(len(lines), dtype=bool)
    repeated[has_word] = ~fresh
    return per_group(repeated, first)


def failing_lines(lines: pa.Array, words: Words, hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Which lines break a rule; lines without words break none."""
    count = np.diff(words.first)
    owner = words.owners()
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    last = words.data[words.ends - 1] == ord("!")
    shouted = last & (words.ends - words.starts > 1) & (words.data[words.ends - 2] == ord("!"))
    fails = (symbols > MOST_SYMBOLS * count) & (symbols > FEW_SYMBOLS)
    fails |= per_group(again, words.first) > MOST_STUTTER * count
    fails |= per_group(shouted, words.first) > MOST_SHOUTED * count
    for pattern in (BOILERPLATE, BARE_BOILERPLATE, NAVIGATION, TEASER):
        fails |= pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
    return fails & (count > 0)


def judge(texts: pa.Array) -> dict[str, pa.Array]:
    """Counts, verdict and cleaned text of every text."""
    split = pc.split_pattern(texts, "\n")
    lines, first = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
    words = find_words(lines, all_but(ASCII_BLANKS))
    hashes, in_line = words.hashes(), np.diff(words.first)
    n_words = per_group(in_line, first)

    def count_bytes(flags: np.ndarray) -> np.ndarray:
        return per_group(flags[words.data], words.offsets)

    symbols = count_bytes(~all_but(SYMBOLS))
    continued = bytes(range(0x80, 0xC0))
    word_chars = per_group(count_bytes(all_but(continued + ASCII_BLANKS)), first)
    n_repeat = repeated_words(hashes, words.first[first])
    base_failed = (n_words < LEAST_WORDS) | (100 * n_repeat > MOST_REPEATED * n_words)
    fails = failing_lines(lines, words, hashes, symbols)
    lost = per_group(np.where(fails, in_line, 0), first)
    left = np.concatenate([[0], np.cumsum(~fails)])[first]
    cleaned = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, type=pa.int32()),
                                                      lines.filter(pa.array(~fails))), "\n")
    return {"n_words": pa.array(n_words), "word_chars": pa.array(word_chars),
            "n_symbols": pa.array(per_group(symbols, first)),
            "n_dup_lines": pa.array(repeated_lines(lines, in_line > 0, first)),
            "n_repeat_words": pa.array(n_repeat), "base_failed": pa.array(base_failed),
            "kept": pa.array(~base_failed & (lost <= MOST_LOST * n_words)), "cleaned": cleaned}


def judge_documents(docs: DataFrame) -> DataFrame:
    """Line-based quality verdict on every text.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, cleaned`` for each row; ``cleaned`` is
    the text without its failing lines.  A text fails outright with fewer than
    20 words or with more than 30 % of them in repeated 8-word windows.  A null
    text has no words; repeated rows are judged alike; other columns are
    ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for keys, texts in text_slices(batch):
                found = judge(texts)
                yield pa.record_batch([keys, *found.values()], names=["doc_id", *found])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words bigint, word_chars bigint, n_symbols bigint, "
             "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, "
             "cleaned string")
