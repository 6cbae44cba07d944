"""Periodic runs against a comparison of all words at every distance."""

from __future__ import annotations

import hashlib
import random

from martkit.llm.periods import Run, periodic_runs, run_digests, runs_in, runs_of_words


def plain_runs(words, shortest, repeats):
    found, seen = [], set()
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(shortest, repeats * period) and not any((start, length, p) in seen for p in range(1, period)):
                found.append(Run(start, length, period))
                seen.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run.start, run.period))


def made_up_words(rng, size, letters):
    words = []
    while len(words) < size:
        piece = [rng.choice(letters) for _ in range(rng.randint(1, 12))]
        words += piece * rng.choice([1, 1, 2, 3, 5, 9]) + piece[: rng.randint(0, len(piece))]
    return words


def test_all_runs_of_short_sequences_are_found():
    rng = random.Random(3)
    for n in range(400):
        words = made_up_words(rng, rng.randint(0, 70), range(rng.choice([1, 2, 3, 9])))
        for shortest, repeats in ((2, 2), (4, 3), (24, 3)):
            assert runs_in(words, shortest, repeats) == plain_runs(words, shortest, repeats), words
            texts = [b"w%d" % word for word in words]
            assert runs_of_words(texts, shortest, repeats) == plain_runs(words, shortest, repeats), words


def test_long_periods_and_long_texts():
    rng = random.Random(5)
    period = [b"%d" % rng.randrange(10**6) for _ in range(5000)]
    words = [b"a"] * 9 + period * 3 + period[:7] + [b"b"] * 40_000
    start = 9 - (period[-1] == b"a")
    assert runs_of_words(words) == [Run(start, 15_007, 5000), Run(15_016, 40_000, 1)]


def test_rows_and_digests(spark):
    loop = " ".join("one two three four".split() * 8)
    rows = [(1, f"start {loop}\tend"), (1, f"start {loop}\tend"), (2, None), (3, ""), (None, "a b"), (4, "x " * 24 + "y " * 24), (5, "é é " * 30)]
    docs = spark.createDataFrame([(i, text, 0, "mine") for i, text in rows], "doc_id long, text string, runs int, collapsed string")
    found = periodic_runs(docs)
    got = sorted(map(tuple, run_digests(found).collect()), key=str)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = []
    for i, text in rows:
        words = [word for word in (text or "").replace("\t", " ").split(" ") if word]
        runs = plain_runs(words, 24, 3)
        best = max(runs, key=lambda run: (run.length / run.period, -run.start), default=None)
        dropped = {n for run in runs for n in range(run.start + run.period, run.start + run.length)}
        kept = " ".join(word for n, word in enumerate(words) if n not in dropped)
        listed = "".join(f"{run.start},{run.length},{run.period}\n" for run in runs)
        wanted.append((i, len(runs), *(best or (None,) * 3), best and 1000 * best.length // best.period, digest(listed), digest(kept)))
    assert got == sorted(wanted, key=str)
    assert {r.collapsed for r in found.collect()} == {"start one two three four end", "", "a b", "x y", "é é"}
    assert run_digests(periodic_runs(docs.limit(0))).collect() == []
