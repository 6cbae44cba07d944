"""Pack tokenised documents into as few fixed-length sequences as possible, by patterns of lengths.

Only the number of pieces of each length matters for the plan, so it is made from that histogram: patterns
of two or three lengths that fill a sequence exactly are repeated as often as a non-negative least-squares
fit to the histogram says, and what is left over goes to the fullest sequence with room. Spark then gives
every piece its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm._common import read_table, stored
from martkit.llm.bpe import kept_for_job, slices_of_text, tokenizer_definition, word_and_marks

CAPACITY = 2048
END_TOKEN = 0
#: Distinct pieces of text whose tokens a worker remembers before it starts afresh.
REMEMBERED = 600_000
#: Rows of one length that are ranked together.
RANKED_TOGETHER = 100_000


class TokenIds:
    """Token ids of whole texts as little-endian 32-bit numbers, remembering those of the pieces between spaces.

    No token of such a tokenizer reaches across a space, so a text's ids are those of its pieces in order.
    """

    def __init__(self, definition: str):
        self.tokenizer, model = Tokenizer.from_str(definition), json.loads(definition)["model"]
        suffix = model["end_of_word_suffix"] or ""
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size() + 1, dtype=bool)
        self.ends_word[[i for token, i in model["vocab"].items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = {piece for pieces in split for piece in pieces if piece not in self.known}
        halves = {piece: found for piece in new if (found := word_and_marks(piece))}
        self._learn_words(list({half for found in halves.values() for half in found if half} - self.known.keys()))
        self._learn_each([piece for piece in new if piece not in halves])
        for piece, (word, marks) in halves.items():
            self.known[piece] = self.known[word] + self.known[marks] if marks else self.known[word]
        for pieces in split:
            yield b"".join(map(self.known.__getitem__, pieces))

    def _learn_words(self, words: list[str], together: int = 20) -> None:
        """Encode some words per call, which is faster, and part their ids after each token that ends a word."""
        groups = [words[n : n + together] for n in range(0, len(words), together)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(list(map(" ".join, groups)), add_special_tokens=False)):
            ids = np.array(found.ids, dtype="<u4")
            stops = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(stops) == len(group):
                flat = ids.tobytes()
                self.known.update((word, flat[start:stop]) for word, start, stop in zip(group, [0, *stops], stops))
            else:  # the tokenizer splits one of them further
                self._learn_each(group)

    def _learn_each(self, pieces: list[str]) -> None:
        for piece, found in zip(pieces, self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)):
            self.known[piece] = np.array(found.ids, dtype="<u4").tobytes()


def cut_into_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, piece, start, length, ids_crc32)``: each text's token ids and an end token, cut every ``capacity`` ids.

    A null text counts as empty and leaves the end token alone. The checksum is that of the ids as
    little-endian 32-bit numbers.
    """

    job, end = uuid.uuid4().hex, np.array(END_TOKEN, dtype="<u4").tobytes()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        token_ids = kept_for_job(job, lambda: TokenIds(definition))
        for batch in batches:
            for rows in slices_of_text(batch):
                out = []
                for n, ids in enumerate(token_ids.encode([text or "" for text in rows.column(1).to_pylist()])):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        out.append((n, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                n, piece, start, length, crc = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(n)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                    ["id", "piece", "start", "length", "ids_crc32"],
                )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(of_batches, f"id {rows.dtypes[0][1]}, piece int, start long, length long, ids_crc32 long")


def packing_plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with repeats that use ``counts[length]`` pieces of every length; none exceeds ``len(counts) - 1``."""
    left = counts.astype(np.int64).copy()
    capacity = len(left) - 1
    patterns = _exact_patterns(left)
    plan = [((capacity,), int(left[capacity]))]
    left[capacity] = 0
    if len(patterns):
        repeats = _fit(patterns, left)
        plan += [(tuple(int(x) for x in pattern if x), int(n)) for pattern, n in zip(patterns, repeats) if n]
        left -= _used(patterns, repeats, len(left)).astype(np.int64)
    return [(pattern, n) for pattern, n in plan + _best_fit(left) if n]


def _exact_patterns(counts: np.ndarray) -> np.ndarray:
    """Pairs, and triples with one length from a coarse grid, that add up to the capacity; rows of three, 0 for none."""
    capacity = len(counts) - 1
    lengths = np.arange(1, capacity)
    found = [np.stack([lengths, capacity - lengths, np.zeros_like(lengths)], axis=1)]
    for third in range(capacity // 16, capacity, max(1, capacity // 16)):
        rest = capacity - third - lengths
        found.append(np.stack([lengths, rest, np.full_like(lengths, third)], axis=1)[rest > 0])
    patterns = np.unique(np.sort(np.concatenate(found), axis=1)[:, ::-1], axis=0)
    return patterns[((counts[patterns] > 0) | (patterns == 0)).all(axis=1)]


def _used(patterns: np.ndarray, repeats: np.ndarray, size: int) -> np.ndarray:
    used = sum(np.bincount(column, weights=repeats, minlength=size) for column in patterns.T)
    used[0] = 0
    return used


def _fit(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Whole repeats near the non-negative least-squares solution that use no length more often than it occurs."""
    size, repeats = len(counts), np.zeros(len(patterns))
    real = patterns > 0
    in_patterns = np.maximum(_used(patterns, np.ones(len(patterns)), size), 1)
    for _ in range(rounds):  # projected gradient, scaled by how often each length and pattern is involved
        error = (counts - _used(patterns, repeats, size)) / in_patterns
        repeats = np.maximum(0, repeats + (error[patterns] * real).sum(axis=1) / real.sum(axis=1))
    share = np.where(real, (counts / np.maximum(_used(patterns, repeats, size), 1e-9))[patterns], np.inf).min(axis=1)
    return np.floor(repeats * np.minimum(1, share)).astype(np.int64)


def _best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Place the longest pieces first, each into the fullest sequence with room; equal cases move together."""
    capacity = len(counts) - 1
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms = np.zeros(capacity + 1, dtype=bool)
    for length in range(capacity, 0, -1):
        n = int(counts[length])
        while n:
            fitting = np.flatnonzero(rooms[length:])
            if len(fitting):
                room = length + int(fitting[0])
                pattern, there = open_[room].pop()
                moved = min(n, there)
                if moved < there:
                    open_[room].append((pattern, there - moved))
                rooms[room] = bool(open_[room])
            else:  # as many at once as fit into new sequences
                room, pattern = capacity, ()
                fit = capacity // length
                if n >= fit > 1:
                    pattern, room = (length,) * (fit - 1), capacity - length * (fit - 1)
                    moved = n // fit
                    n -= moved * (fit - 1)
                else:
                    moved = n if fit == 1 else 1
            open_[room - length].append(((*pattern, length), moved))
            rooms[room - length] = True
            n -= moved
    return [pattern for patterns in open_.values() for pattern in patterns]


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """One row per place in a pattern: which ranks of which length go there, from which sequence on, at which offset."""
    rows, sequence, ranked = [], 0, defaultdict(int)
    for pattern, repeats in plan:
        offset = 0
        for length in pattern:
            rows.append((length, ranked[length], sequence, offset))
            ranked[length] += repeats
            offset += length
        sequence += repeats
    return pd.DataFrame(rows, columns=["length", "first_rank", "first_sequence", "offset"]).sort_values(["length", "first_rank"], ignore_index=True)


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: gapless places in sequences of at most ``capacity`` tokens.

    ``pieces`` has the columns of ``cut_into_pieces`` and is read more than once, so it should be a written
    table. Only the histogram of lengths, ``capacity`` numbers, reaches Spark's driver. Repeated rows each
    get a place of their own; no pieces give no rows.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    slots = _slots(packing_plan(counts))
    keys = slots["length"].to_numpy() << 44 | slots["first_rank"].to_numpy()
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("id", "piece"), F.lit(1 + int(counts.max()) // RANKED_TOGETHER)))
    before = salted.groupBy("length", "salt").count()
    before = before.select("length", "salt", (F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy("id", "piece", "ids_crc32", "start")) - 1
    ranked = salted.withColumn("within", within).join(before, ["length", "salt"]).withColumn("rank", F.col("before") + F.col("within")).drop("salt", "before", "within")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            at = np.searchsorted(keys, rows["length"].to_numpy() << 44 | rows["rank"].to_numpy(), side="right") - 1
            found = slots.iloc[at].reset_index(drop=True)
            rows["sequence_id"] = found["first_sequence"] + rows["rank"] - found["first_rank"]
            rows["offset"] = found["offset"]
            yield rows[columns]

    columns = [*pieces.columns, "sequence_id", "offset"]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long"
    return ranked.mapInPandas(place, schema)


def packed_texts(spark: SparkSession, docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece of every document."""
    pieces = stored(spark, cut_into_pieces(docs, definition, capacity), "pieces")
    return pack(spark, pieces, capacity).withColumnRenamed("id", "doc_id")


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Pack all documents into sequences of 2048 tokens.

    ``tokenizer`` is a file in the folder that the environment variable ``TOKENIZER_DIR`` names, or a path.
    """
    definition = tokenizer_definition(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
    return packed_texts(spark, read_table(spark, tables_dir, "documents"), definition)
