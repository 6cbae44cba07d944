"""Stretches of words that repeat themselves with a fixed period, as loops of a generator or a broken export leave them.

All runs are found exactly, whatever their period. The words are read into a suffix automaton, and for every
prefix in turn the path from its state to the root is walked as in a link-cut tree: states that last occurred
together lie on one segment of the path. A segment whose texts ended ``d`` words ago and are ``d`` words long
or more shows two equal neighbours, a square of period ``d``; reaching as far back as the text agrees makes it
a run. Texts without any longer repeated piece, which are most, are told apart first by hashes.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.bpe import slices_of_text

SHORTEST_RUN = 24
LEAST_REPEATS = 3


class Run(NamedTuple):
    """Words ``start`` to ``start + length - 1``, in which words ``period`` apart are equal."""

    start: int
    length: int
    period: int


class SuffixAutomaton:
    """States of all pieces of a sequence: the longest piece of each, its suffix link, and the state of each prefix.

    State 1 stands for the empty piece; 0 means none. Most states have one way on, kept in two arrays.
    """

    def __init__(self, symbols: Sequence[int]) -> None:
        self.longest, self.link, self.prefixes = array("q", [0, 0]), array("q", [0, 0]), array("q")
        self._symbol, self._target = array("q", [-1, -1]), array("q", [0, 0])
        self._further: dict[int, dict[int, int]] = {}
        last = 1
        for symbol in symbols:
            last = self._append(last, symbol)
            self.prefixes.append(last)

    def _new(self, longest: int, link: int) -> int:
        self.longest.append(longest)
        self.link.append(link)
        self._symbol.append(-1)
        self._target.append(0)
        return len(self.longest) - 1

    def _next(self, state: int, symbol: int) -> int:
        if self._symbol[state] == symbol:
            return self._target[state]
        return self._further[state].get(symbol, 0) if state in self._further else 0

    def _lead(self, state: int, symbol: int, target: int) -> None:
        if self._symbol[state] in (-1, symbol):
            self._symbol[state], self._target[state] = symbol, target
        else:
            self._further.setdefault(state, {})[symbol] = target

    def _append(self, last: int, symbol: int) -> int:
        new, state = self._new(self.longest[last] + 1, 1), last
        while state and not (known := self._next(state, symbol)):
            self._lead(state, symbol, new)
            state = self.link[state]
        if state:
            self.link[new] = known if self.longest[known] == self.longest[state] + 1 else self._split(state, symbol, known)
        return new

    def _split(self, state: int, symbol: int, known: int) -> int:
        """Give the shorter pieces of ``known`` a state of their own."""
        shorter = self._new(self.longest[state] + 1, self.link[known])
        self._symbol[shorter], self._target[shorter] = self._symbol[known], self._target[known]
        if known in self._further:
            self._further[shorter] = dict(self._further[known])
        self.link[known] = shorter
        while state and self._next(state, symbol) == known:
            self._lead(state, symbol, shorter)
            state = self.link[state]
        return shorter


class LastOccurrences:
    """Where the pieces of each state last ended, in a link-cut tree over the suffix links.

    Every path segment is a splay tree by depth; its root knows the one place where all its states last ended.
    """

    def __init__(self, links: Sequence[int]) -> None:
        self.up, size = array("q", links), len(links)
        self.left, self.right, self.ended = (array("q", bytes(8 * size)) for _ in range(3))

    def access(self, state: int, now: int) -> Iterator[tuple[int, int]]:
        """Make ``now`` the last end of all states from ``state`` to the root; yields each segment's deepest state and its end before."""
        lower, at = 0, state
        while at:
            self._splay(at)
            if self.ended[at]:
                yield at, self.ended[at]
            if self.right[at]:
                self.ended[self.right[at]] = self.ended[at]
            self.right[at] = lower
            lower, at = at, self.up[at]
        self.ended[lower] = now
        self._splay(state)

    def _side(self, node: int) -> array | None:
        """The array that holds ``node`` as a child within its segment; None for a segment's root."""
        above = self.up[node]
        if above and self.left[above] == node:
            return self.left
        return self.right if above and self.right[above] == node else None

    def _splay(self, node: int) -> None:
        while (side := self._side(node)) is not None:
            above = self.up[node]
            if (outer := self._side(above)) is not None:
                self._rotate(above if outer is side else node)
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        above = self.up[node]
        near, far = (self.left, self.right) if self.left[above] == node else (self.right, self.left)
        outer, top = self._side(above), self.up[above]
        if outer is None:
            self.ended[node] = self.ended[above]
        else:
            outer[top] = node
        inner = near[above] = far[node]
        if inner:
            self.up[inner] = above
        far[node] = above
        self.up[above], self.up[node] = node, top


def runs_in(symbols: Sequence[int], shortest: int = SHORTEST_RUN, repeats: int = LEAST_REPEATS) -> list[Run]:
    """All runs with ``shortest`` symbols and ``repeats`` periods or more (two at least), by start, then period."""
    automaton = SuffixAutomaton(symbols)
    last, found = LastOccurrences(automaton.link), {}
    for now, state in enumerate(automaton.prefixes, 1):
        for deepest, ended in last.access(state, now):
            period = now - ended
            length = automaton.longest[deepest] + period
            if length >= shortest and length >= repeats * period:
                found[now - length, period] = length
    return [Run(start, found[start, period], period) for start, period in sorted(found)]


def _repeated_stretches(words: Sequence[bytes], piece: int) -> Iterator[tuple[int, int]]:
    """First word and end of each stretch covered by pieces of ``piece`` words that the text holds twice."""
    if len(words) <= piece:
        return
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size = 1
    while size < piece:
        step = min(size, piece - size)
        hashes = (hashes[:-step] ^ hashes[:-step] >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        size += step
    in_order = np.sort(hashes)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(twice):
        return
    starts = np.flatnonzero(np.isin(hashes, twice))
    gaps = np.flatnonzero(np.diff(starts) > piece)
    yield from zip(starts[np.append(0, gaps + 1)].tolist(), (starts[np.append(gaps, len(starts) - 1)] + piece).tolist())


def runs_of_words(words: Sequence[bytes], shortest: int = SHORTEST_RUN, repeats: int = LEAST_REPEATS) -> list[Run]:
    """As ``runs_in``, over words.

    Without its last period a run still has ``1 - 1 / repeats`` of its length and occurs twice, so only
    stretches made of repeated pieces of that length are read into an automaton.
    """
    found = []
    for start, end in _repeated_stretches(words, max(1, shortest * (repeats - 1) // repeats)):
        if end - start >= shortest:
            numbers: dict[bytes, int] = {}
            symbols = [numbers.setdefault(word, len(numbers)) for word in words[start:end]]
            found += [run._replace(start=start + run.start) for run in runs_in(symbols, shortest, repeats)]
    return found


def strongest(runs: Sequence[Run]) -> Run | None:
    """The run with most periods; of equal ones the first, then the one with the shorter period."""
    return max(runs, key=lambda run: (Fraction(run.length, run.period), -run.start, -run.period), default=None)


def without_repeats(words: Sequence[bytes], runs: Sequence[Run]) -> list[bytes]:
    """The words with only the first period of every run."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for run in runs:
        change[run.start + run.period] += 1
        change[run.start + run.length] -= 1
    return [words[n] for n in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()] if runs else list(words)


def periodic_runs(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shortest: int = SHORTEST_RUN, repeats: int = LEAST_REPEATS
) -> DataFrame:
    """``(id, n_words, runs, strongest, collapsed)`` per row of ``docs``: its runs, and its text without their repeats.

    Words lie between ASCII white space; ``collapsed`` joins the words that stay by one space. A null or empty
    text has no words, no runs and an empty ``collapsed``; ``strongest`` is null without runs. Repeated rows are
    repeated in the result, an empty table gives an empty one, and other columns are not read. A text is held
    whole in its task, with some 200 bytes for each word inside repeated stretches.
    """
    if repeats < 2:
        raise ValueError("a run has two periods at least")
    run_type = pa.struct([(name, pa.int64()) for name in Run._fields])
    types = [pa.int64(), pa.list_(run_type), run_type, pa.binary()]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_of_text(batch):
                found = []
                for text in rows.column(1):
                    words = (text.as_py() or b"").split()
                    runs = runs_of_words(words, shortest, repeats)
                    best = strongest(runs)
                    found.append((len(words), [run._asdict() for run in runs], best and best._asdict(), b" ".join(without_repeats(words, runs))))
                columns = [pa.array(column, kind) for column, kind in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays([rows.column(0), *columns], ["id", "n_words", "runs", "strongest", "collapsed"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    run = "struct<start: long, length: long, period: long>"
    found = rows.mapInArrow(of_batches, f"id {rows.dtypes[0][1]}, n_words long, runs array<{run}>, strongest {run}, collapsed binary")
    return found.select(F.col("id").alias(id_column), "n_words", "runs", "strongest", F.col("collapsed").cast("string").alias("collapsed"))


def run_digests(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One flat row per text of ``periodic_runs``: the strongest run, and digests of all runs and of the collapsed text."""
    best = F.col("strongest")
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        id_column, F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
