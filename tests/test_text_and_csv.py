"""Word counting, the lookup, text and CSV readers and the file sinks, on made-up text."""

from __future__ import annotations

import collections
import os
import random
import re

import pytest

from martkit.operators.words import word_count, word_occurrences
from martkit.plans.words import word_count_job, word_lookup_job
from martkit.sources.text import scan_text_lines


def lines_df(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")


def test_word_count_keeps_case_and_punctuation(spark):
    # made-up lines with double spaces, a blank line, tabs, form feeds and a trailing carriage return
    lines = ["Data data  data.", "", "   ", "  the The the\tend\r", "data. x\fy"]
    got = {r.word: r.cnt for r in word_count(lines_df(spark, lines)).collect()}
    assert got == {"Data": 1, "data": 1, "data.": 2, "the": 2, "The": 1, "end": 1, "x": 1, "y": 1}


def test_word_count_matches_brute_force(spark):
    rng = random.Random(7)
    alphabet = ["a", "b", "Z", ".", ",", "é", "ß", " ", " ", "\t", "\f", "\r", " ", " ", "'"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    expected = collections.Counter(w for line in lines for w in re.findall(r"[^ \t\n\r\f]+", line))
    got = {r.word: r.cnt for r in word_count(lines_df(spark, lines)).collect()}
    assert got == dict(expected)


def test_word_lookup_present_and_absent(spark):
    counts = word_count(lines_df(spark, ["data data. data.", "The the"]))
    assert [tuple(r) for r in word_occurrences(counts, "data.").collect()] == [(2,)]
    assert [tuple(r) for r in word_occurrences(counts, "Zyzzyva").collect()] == [(0,)]
    assert [tuple(r) for r in word_occurrences(counts, "the.").collect()] == [(0,)]


def test_word_count_job_writes_sorted_tab_lines_and_lookup_file(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("b a a\nc\n")
    with open(os.path.join(src, "b.txt"), "w") as f:
        f.write("a Innsmouth\n")
    out = os.path.join(scratch, "counts")
    counts = {r.word: r.cnt for r in word_count_job(spark, src, out).collect()}
    assert counts == {"a": 3, "b": 1, "c": 1, "Innsmouth": 1}
    text = "".join(open(os.path.join(out, n)).read() for n in sorted(os.listdir(out)) if n.startswith("part-"))
    assert text.splitlines() == sorted(text.splitlines())
    assert "a\t3" in text.splitlines()
    answer = os.path.join(scratch, "answer")
    assert [tuple(r) for r in word_lookup_job(spark, out, "a", answer).collect()] == [(3,)]
    word_lookup_job(spark, out, "zzz", answer)
    parts = [n for n in os.listdir(answer) if n.startswith("part-")]
    assert "".join(open(os.path.join(answer, n)).read() for n in parts).strip() == "0"


def test_text_input_missing_or_empty_stops_before_writing(spark, scratch):
    out = os.path.join(scratch, "counts")
    with pytest.raises(FileNotFoundError):
        word_count_job(spark, os.path.join(scratch, "missing"), out)
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    with pytest.raises(FileNotFoundError):
        scan_text_lines(spark, empty)
    assert not os.path.exists(out)
