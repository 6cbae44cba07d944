"""Licence notices and quality rules against plain Python over the same texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from martkit.llm import licenses, quality

NOTICE = licenses.NOTICES[0].text


def texts(sf01, spark):
    """Stored documents, and made-up ones with notices, repeats and odd characters."""
    rng = random.Random(2)
    parts = ["Under the MIT License", "Apache License, Version 2.0", "CC BY-NC", "cc by nc cc by nc", "mit", "K", "É under the mit license", "a b c d e f g", "a b c", "|", "x", "\n", "\t", "&&&", "1", "under", "the"]
    made = [" ".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(400)]
    edited = NOTICE.replace("hereby ", "").replace("copy", "fine copy")
    made += [None, "", " ", "\n\n", NOTICE, "see: " + NOTICE.upper() + ".", "before " * 50 + edited, NOTICE[: len(NOTICE) // 2], "w " * 100_000]
    return [r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").select("text").limit(300).collect()] + made


def test_phrases_are_found_at_every_place(spark, sf01):
    rows = list(enumerate(texts(sf01, spark)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("words", F.lit("clash"))
    found = {r.doc_id: r for r in licenses.scan_licenses(spark, docs).collect()}
    assert len(found) == len(rows)
    for n, text in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(licenses.WORD, lower)
        places = [(i, p.label) for p in licenses.PHRASES for i in range(len(words)) if words[i : i + len(p.text.split())] == p.text.split()]
        row, at = found[n], [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(at, default=None), max(at, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""} and 0 <= row.score <= 1
    last = len(rows)
    assert [found[n].labels for n in range(last - 5, last - 1)] == ["mit", "mit", "mit", ""]


def test_licences_that_differ_in_a_word_or_two_are_told_apart(spark):
    commons = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    gnu = "You can redistribute {} and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    rows = [
        (commons.format(""), "cc-by"), (commons.format("-ShareAlike"), "cc-by-sa"), (commons.format("-NoDerivatives"), "cc-by-nd"), (commons.format("-NonCommercial"), "cc-by-nc"),
        (commons.format("-NonCommercial-ShareAlike"), "cc-by-nc-sa"), (commons.format("-NonCommercial-NoDerivatives"), "cc-by-nc-nd"), (commons.format(" - Non-Commercial - Share Alike"), "cc-by-nc-sa"),
        (gnu.format("it", ""), "gpl"), (gnu.format("it", "Lesser "), "lgpl"), (gnu.format("it", "Library "), "lgpl"), (gnu.format("it", "Affero "), "agpl"), (gnu.format("this library", ""), "gpl"),
        ("This work is licensed under the GNU Lesser General Public License", "lgpl"), ("This work is licensed under the GNU General Public License", "gpl"),
        (commons.format("") + " Non-commercial use is welcome. " + gnu.format("it", "Affero "), "agpl,cc-by"),
    ]
    docs = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(spark, docs).collect()} == {n: label for n, (_, label) in enumerate(rows)}


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "cc by nc"), (1, "cc by nc"), (1, "other words here"), (None, None)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.n_base) for r in licenses.scan_licenses(spark, docs).collect()) == [("1", 0), ("1", 1), ("None", 0)]
    assert licenses.scan_licenses(spark, docs.limit(0)).collect() == []


def test_quality_measures(spark, sf01):
    rows = list(enumerate(texts(sf01, spark)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lines", F.lit(1))
    found = {r.doc_id: r.quality for r in quality.judged(docs).collect()}
    for n, text in rows:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen, covered = {}, set()
        for i, run in enumerate(runs):
            seen.setdefault(run, []).append(i)
        for at in seen.values():
            if len(at) > 1:
                covered |= {i + k for i in at for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
        expected = len(words), sum(map(len, words)), len(re.findall(quality.SYMBOLS, text)), len(lines) - len(set(lines)), len(covered)
        row = found[n]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, text[:200]
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row.kept and row.base_failed)


def test_lines_are_removed_before_documents_are_judged(spark):
    body = "\n".join(" ".join(f"word{i}x{k}" for k in range(12)) + "." for i in range(6))
    menu = "Home | News | Sport | Weather | Travel"
    rows = [(1, body), (2, f"{menu}\n{body}\nAll rights reserved."), (3, "\n".join(f"{menu} {i} | Page {i * 7} | Item {i * 3}" for i in range(20))), (4, None)]
    found = {r.doc_id: r.quality for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].cleaned == found[2].cleaned == body and found[1].kept and found[2].kept
    assert not found[3].kept and found[3].cleaned == "" and not found[4].kept


def test_boilerplate_lines_of_any_length_fail_and_prose_stays(spark):
    lines = {
        "Read more": False, "Click here to subscribe to our letter": False, "© 2021": False, "https://example.com/a?b=1": False, "We use cookies. Privacy policy. " * 20: False,
        "To log in, take the password that came by post.": True, "Those who read more than one book a week know the feeling well.": True, "See https://example.com for the whole story of the old mill by the river.": True,
    }
    found = spark.createDataFrame([(line,) for line in lines], "line string").select("line", quality.line_fails(F.col("line")).alias("fails")).collect()
    assert {r.line: not r.fails for r in found} == lines
