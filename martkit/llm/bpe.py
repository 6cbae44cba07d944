"""Byte-pair encoding and decoding by guess and check.

Most words are encoded by taking the longest known token again and again. That guess is right exactly when
no merge could have joined two neighbouring tokens across their border, which is checked for all pairs of
neighbours at once; only words with a wrong border go through the merges one by one.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import string
import unicodedata
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm._common import read_table

NEVER = np.iinfo(np.int64).max
#: Distinct pieces of text whose tokens a worker remembers before it starts afresh.
REMEMBERED = 800_000
#: Letters of a word from which on its merges are found through a heap, which gives the same tokens.
LONG_WORD = 200
_KEPT_FOR_JOB: dict[str, Any] = {}


def kept_for_job(job: str, make: Callable[[], Any]) -> Any:
    """What a Python worker keeps from task to task of one job; the first task of another job drops it."""
    if job not in _KEPT_FOR_JOB:
        _KEPT_FOR_JOB.clear()
        _KEPT_FOR_JOB[job] = make()
    return _KEPT_FOR_JOB[job]


def word_and_marks(piece: str) -> tuple[str, str] | None:
    """The word of a piece such as ``Word,`` and the punctuation after it, if it is made up of these two.

    Word tokenizers that ignore case encode the two apart, so tokens known for ``word`` and ``,`` serve again.
    Letters that normalising or lower case turns into a letter and a mark would join the punctuation, so a
    word with such a letter is left whole.
    """
    word = piece.rstrip(string.punctuation)
    lower = word.lower()
    if not lower.isalpha():
        return None
    if word.isascii():
        return lower, piece[len(word) :]
    return (word, piece[len(word) :]) if unicodedata.is_normalized("NFC", word) else None


class WordPieceMerger:
    """Token ids of pre-split words under the merges of a tokenizer file whose words end in a suffix."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self.end, self.ids = model["end_of_word_suffix"] or "", model["vocab"]
        self.longest = max(map(len, self.ids))
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        # For the check: of each token, when it is made and of which two; and all merges as sorted keys.
        size = max(self.ids.values()) + 1
        self.made, self.left, self.right = np.full(size, -1), np.arange(size), np.arange(size)
        keys = np.empty(len(merges), dtype=np.int64)
        for rank, (a, b) in enumerate(merges):
            a, b, whole = self.ids[a], self.ids[b], self.ids[a + b]
            keys[rank] = a << 32 | b
            if self.made[whole] < 0:
                self.made[whole], self.left[whole], self.right[whole] = rank, a, b
        self.merge_ranks = np.argsort(keys)
        self.merge_keys = keys[self.merge_ranks]

    def encode(self, words: list[str]) -> list[list[int]]:
        guesses = [self._longest_first(word) for word in words]
        lengths = np.fromiter(map(len, guesses), dtype=np.int64, count=len(guesses))
        tokens = np.fromiter((t for guess in guesses for t in guess), dtype=np.int64, count=int(lengths.sum()))
        word_of = np.repeat(np.arange(len(words)), lengths)
        inside = word_of[1:] == word_of[:-1]
        pairs, where = np.unique(tokens[:-1][inside] << 32 | tokens[1:][inside], return_inverse=True)
        wrong = np.zeros(len(words), dtype=bool)
        wrong[word_of[1:][inside][~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[where]]] = True
        wrong[lengths == 0] = True
        for n in np.flatnonzero(wrong):
            guesses[n] = self._merge(words[n])
        return guesses

    def _longest_first(self, word: str) -> list[int]:
        """Longest known tokens from the left; nothing if a character has no token."""
        found, at, size = [], 0, len(word)
        while at < size:
            token = self.ids.get(word[at:] + self.end) if size - at <= self.longest else None
            if token is not None:
                return [*found, token]
            for stop in range(min(size - 1, at + self.longest), at, -1):
                if (token := self.ids.get(word[at:stop])) is not None:
                    break
            else:
                return []
            found.append(token)
            at = stop
        return found

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the text of each two tokens gives these tokens again.

        Seen backwards in time, the token beside the border falls apart into its halves. A merge across the
        border happens if its rank comes before that at which either neighbour was used up; of equal merges
        the leftmost comes first.
        """
        x, y = left.copy(), right.copy()
        x_until, y_until = np.full(len(x), NEVER), np.full(len(x), NEVER)
        good, open_ = np.ones(len(x), dtype=bool), np.arange(len(x))
        while len(open_):
            a, b = x[open_], y[open_]
            key = a << 32 | b
            at = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
            rank = np.where(self.merge_keys[at] == key, self.merge_ranks[at], NEVER)
            crossed = (rank < x_until[open_]) & (rank <= y_until[open_]) & (rank < NEVER)
            good[open_[crossed]] = False
            made_a, made_b = self.made[a], self.made[b]
            on = ~crossed & (np.maximum(made_a, made_b) >= 0)
            split_left = on & (made_a > made_b)
            split_right = on & ~split_left
            x_until[open_[split_left]] = made_a[split_left]
            x[open_[split_left]] = self.right[a[split_left]]
            y_until[open_[split_right]] = made_b[split_right]
            y[open_[split_right]] = self.left[b[split_right]]
            open_ = open_[on]
        return good

    def _merge(self, word: str) -> list[int]:
        """Apply the merges one by one, the earliest in the list and then the leftmost first."""
        parts = [*word[:-1], word[-1] + self.end] if word else []
        if len(parts) > LONG_WORD:
            return self._merge_from_heap(parts)
        ranks = [self.ranks.get(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (rank := min(ranks)) < NEVER:
            at = ranks.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.ranks.get((parts[at - 1], parts[at]), NEVER)
            if at < len(ranks):
                ranks[at] = self.ranks.get((parts[at], parts[at + 1]), NEVER)
        return [self.ids[part] for part in parts if part in self.ids]

    def _merge_from_heap(self, parts: list[str]) -> list[int]:
        """The same merges in the same order, in time that grows hardly faster than the word."""
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank, at) for at, pair in enumerate(zip(parts, parts[1:])) if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            other = after[at]
            if other >= size or self.ranks.get((parts[at], parts[other])) != rank:
                continue  # one of the two has been merged since
            parts[at], parts[other] = parts[at] + parts[other], ""
            after[at] = after[other]
            if after[at] < size:
                before[after[at]] = at
            for left, right in ((before[at], at), (at, after[at])):
                if left >= 0 and right < size and (rank := self.ranks.get((parts[left], parts[right]))) is not None:
                    heapq.heappush(heap, (rank, left))
        return [self.ids[part] for part in parts if part in self.ids]


class TextCodec:
    """Encodes and decodes whole texts as the tokenizer file says, remembering the pieces between spaces.

    Nothing in such a tokenizer's rules reaches across white space, so a text's tokens are those of its
    pieces in order. Normalisation and the split into words are the tokenizer's own.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.merger = Tokenizer.from_str(definition), WordPieceMerger(definition)
        added = json.loads(definition)["added_tokens"]
        self.added = {t["content"]: t["id"] for t in added}
        self.at_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        self.token_of = {i: token for token, i in (self.merger.ids | self.added).items()}
        self.known: dict[str, tuple[int, str, str]] = {}

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode the pieces not seen yet, all in one go: count of tokens, ids as text, decoded text."""
        new = [piece for piece in pieces if piece not in self.known]
        split = {piece: halves for piece in new if (halves := word_and_marks(piece))}
        self._learn_whole({piece for piece in new if piece not in split} | {half for halves in split.values() for half in halves})
        for piece, (word, marks) in split.items():
            n, ids, decoded = self.known[word]
            if marks:
                more, marks_ids, marks_decoded = self.known[marks]
                n, ids, decoded = n + more, f"{ids} {marks_ids}", f"{decoded} {marks_decoded}"
            self.known[piece] = n, ids, decoded

    def _learn_whole(self, pieces: set[str]) -> None:
        new = [piece for piece in pieces if piece not in self.known]
        parts, part_of = [], []
        for n, piece in enumerate(new):
            if piece.isascii() and piece.isalpha():
                parts.append(piece.lower())
                part_of.append(n)
                continue
            for text in self.at_added.split(piece) if self.at_added and "<" in piece else [piece]:
                if text in self.added:
                    parts.append(text)
                    part_of.append(n)
                elif text:
                    words = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))
                    parts += [word for word, _ in words]
                    part_of += [n] * len(words)
        ids: list[list[int]] = [[] for _ in new]
        words = list(set(parts) - self.added.keys())
        encoded = dict(zip(words, self.merger.encode(words))) | {token: [i] for token, i in self.added.items()}
        for n, part in zip(part_of, parts):
            ids[n] += encoded[part]
        for piece, found in zip(new, ids):
            self.known[piece] = len(found), " ".join(map(str, found)), " ".join(map(self.token_of.__getitem__, found))

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """For each text: how many tokens, their ids joined by spaces, and the text decoded from them."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn({piece for pieces in split for piece in pieces})
        for pieces in split:
            found = [self.known[piece] for piece in pieces if piece]
            yield sum(f[0] for f in found), " ".join(f[1] for f in found if f[0]), " ".join(f[2] for f in found if f[0])


def tokenizer_definition(path: str) -> str:
    """The text of a tokenizer file, read once by Spark's driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded_digests(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)`` per row of ``docs``, over whole texts.

    The digests are those of the decimal ids joined by spaces and of the text decoded from the ids. A null
    text counts as empty and has no tokens; repeated rows are repeated in the result.
    """

    job = uuid.uuid4().hex

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept_for_job(job, lambda: TextCodec(definition))
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            for rows in slices_of_text(batch):
                found = [(n, digest(ids), digest(decoded)) for n, ids, decoded in codec.encode([t or "" for t in rows.column(1).to_pylist()])]
                n_tokens, ids, decoded = zip(*found)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(n_tokens, pa.int64()), pa.array(ids), pa.array(decoded)], names)

    names = [id_column, "n_tokens", "ids_sha256", "decoded_sha256"]
    rows = docs.select(F.col(id_column), F.col(text_column))
    return rows.mapInArrow(of_batches, f"`{id_column}` {rows.dtypes[0][1]}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def slices_of_text(batch: pa.RecordBatch, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with up to ``most_bytes`` in the second column, one row at least."""
    sizes = np.nan_to_num(pa.compute.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(float))
    runs = (np.cumsum(sizes) // most_bytes).astype(np.int64)
    starts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), batch.num_rows] if batch.num_rows else []
    for start, stop in zip(starts, starts[1:]):
        yield batch.slice(start, stop - start)


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document.

    ``tokenizer`` is a file in the folder that the environment variable ``TOKENIZER_DIR`` names, or a path.
    """
    definition = tokenizer_definition(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
    return encoded_digests(read_table(spark, tables_dir, "documents"), definition)
