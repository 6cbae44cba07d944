"""Remove passages that an earlier document holds too, byte for byte.

A passage is any run of ``LENGTH`` bytes. Documents are dealt into blocks, and every passage gets a key, the
lowest hash among its short substrings, so that equal passages share it and neighbouring ones mostly too.
First the blocks tell which keys they hold; only stretches under keys that two documents share are then
gathered by key. There, equal stretches are merged, and where different ones share a key, the equal passages
among them are found in their suffix order: breadth-first backward steps over the Burrows-Wheeler transform
derive the common prefixes of neighbouring suffixes by increasing length, and stop at the passage length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm._common import read_table

LENGTH = 50
SUBSTRING = 20
BLOCK_BYTES = 4 << 20
#: Blocks that hold a key beyond which its passages are gathered one by one, each under a key of its own.
CROWDED = 2000
NO_ID = np.iinfo(np.int64).max
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES, OTHER_CODES = np.random.default_rng(1).integers(1, 1 << 63, (2, 256), dtype=np.uint64)


class Stretches(NamedTuple):
    """Runs of neighbouring passages with one key: row of the document, first byte in the block, passages, key, text hash."""

    row: np.ndarray
    start: np.ndarray
    passages: np.ndarray
    key: np.ndarray
    text: np.ndarray

    def take(self, which: np.ndarray) -> Stretches:
        return Stretches(*(column[which] for column in self))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


def stretches(raw: np.ndarray, ends: np.ndarray) -> Stretches:
    """All passages of the documents in ``raw``, which end at ``ends``; none reaches across two documents."""
    found = [Stretches(*(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64)))]
    for at in range(0, len(raw) - LENGTH + 1, BLOCK_BYTES):  # so that a very long text needs no more room
        part = raw[at : at + BLOCK_BYTES + LENGTH - 1].tobytes()
        eights = np.ndarray((len(part) - 7,), "<u8", part, 0, (1,))
        lowest = _mixed(eights[: len(part) - SUBSTRING + 1] * np.uint64(BASE) ^ eights[SUBSTRING - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F))
        width, span = LENGTH - SUBSTRING + 1, 1
        while span < width:
            step = min(span, width - span)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            span += step
        inside = ends[(ends > at) & (ends < at + len(lowest) + LENGTH)] - at
        cuts = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1, inside, inside - LENGTH + 1])
        cuts = np.unique(cuts[(cuts >= 0) & (cuts < len(lowest))])
        row = np.searchsorted(ends, cuts + at, side="right")
        passages = np.diff(np.append(cuts, len(lowest)))
        whole = cuts + at + LENGTH <= ends[row]
        cuts, row, passages = cuts[whole], row[whole], passages[whole]
        found.append(Stretches(row, cuts + at, passages, lowest[cuts], _text_hashes(np.frombuffer(part, np.uint8), cuts, passages + LENGTH - 1)))
    return Stretches(*map(np.concatenate, zip(*found)))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, dtype=np.uint64))


def _text_hashes(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A hash of each text ``raw[start : start + length]``, from running sums that wrap around."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes[raw] * _powers(BASE, len(raw)), dtype=np.uint64)])
    return _mixed((sums[starts + lengths] - sums[starts]) * _powers(INVERSE, len(raw) + 1)[starts]) if len(starts) else np.empty(0, np.uint64)


def _block(table: pa.Table, id_at: int, text_at: int) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The block's rows in a fixed order, their ids, all their bytes, and where each row's bytes end."""
    table = table.take(pa.compute.sort_indices(table, [(table.column_names[id_at], "ascending"), (table.column_names[text_at], "ascending")]))
    texts = table.column(text_at).combine_chunks().fill_null(b"")
    ends = np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    raw = np.frombuffer(b"".join(texts.to_pylist()), dtype=np.uint8)
    return table, table.column(id_at).cast(pa.int64()).fill_null(NO_ID).to_numpy(), raw, ends


def _grouped(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each label with the positions that have it."""
    order = np.argsort(labels, kind="stable")
    for positions in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1) if len(order) else ():
        yield int(labels[positions[0]]), positions


def _read(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(value, dtype=kind) for value in column.to_pylist()]


def _suffix_order(symbols: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each suffix in sorted order, and each suffix's place in it, by doubling the length compared.

    ``stop`` holds for each symbol where its text ends. The ends of texts differ from each other, in the texts'
    order, so no comparison goes on into the next text. Only suffixes that are still equal are sorted again.
    """
    size, step = len(symbols), 7  # so many symbols of nine bits fit into one number
    padded = np.concatenate([symbols, np.zeros(step, dtype=np.int64)])
    key = np.zeros(size, dtype=np.int64)
    for n in range(step):
        key = key << 9 | padded[n : n + size]
    beyond = np.maximum(step - 1 - (stop - np.arange(size)), 0)
    key = key >> 9 * beyond << 9 * beyond
    ends = np.flatnonzero(symbols == 0)
    key[ends] = np.arange(len(ends))
    order, rank, places = np.empty(size, dtype=np.int64), np.empty(size, dtype=np.int64), np.arange(size)
    members = places
    while len(places):
        by_key = np.argsort(key)
        members, key = members[by_key], key[by_key]
        order[places] = members
        new = np.concatenate([[True], key[1:] != key[:-1], [True]])
        first = places[np.maximum.accumulate(np.where(new[:-1], np.arange(len(places)), 0))]
        rank[members] = first
        tied = ~(new[:-1] & new[1:])
        places, members = places[tied], members[tied]
        key = first[tied] << 32 | rank[np.minimum(members + step, stop[members])]
        step *= 2
    return order, rank


def equal_passages(texts: list[bytes], owners: np.ndarray) -> np.ndarray:
    """For each passage of each text in turn, the smallest owner of a text that holds it."""
    lengths = np.array([len(text) for text in texts])
    stops = np.cumsum(lengths + 1) - 1
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int64) + 1
    symbols[stops] = 0  # below all bytes, so that no passage is found across two texts
    order, rank = _suffix_order(symbols, np.repeat(stops, lengths + 1))
    transform = symbols[order - 1].astype(np.uint16)
    # Row i of the suffix order is the suffix at row back[i], with one symbol more in front.
    back = np.argsort(transform, kind="stable").astype(np.int32)
    first = transform[back]
    border = np.concatenate([[True], first[1:] != first[:-1]]) | (first == 0)  # common prefix with the row before shorter than the level
    open_ = np.flatnonzero(~border).astype(np.int32)
    here, before = back[open_], back[open_ - 1]
    for _ in range(LENGTH - 1):
        borders = np.cumsum(border, dtype=np.int32)
        parted = borders[here] > borders[before]
        if not parted.any():
            break
        border[open_[parted]] = True
        open_, here, before = open_[~parted], here[~parted], before[~parted]
    owner = np.repeat(owners, lengths + 1)
    smallest = np.minimum.reduceat(owner[order], np.flatnonzero(border))[np.cumsum(border) - 1]
    begins = np.arange(len(symbols)) <= np.repeat(stops, lengths + 1) - LENGTH
    return smallest[rank][begins]


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES, crowded: int = CROWDED) -> DataFrame:
    """``docs`` without the text column, and with ``kept, n_bytes, n_removed, n_spans``: one row for each.

    ``kept`` holds the text's UTF-8 bytes without those under a passage of ``LENGTH`` bytes that also starts in
    a document with a smaller id (integers); ``n_spans`` counts the gaps. Passages are compared as they
    were, not as left after removals. A null text counts as empty; rows that share an id do not affect
    each other, and a row without id counts as the last. Columns with the names of the new ones are replaced.
    """
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks = 1 + total // block_bytes
    names = docs.columns
    id_at, text_at = names.index(id_column), names.index(text_column)
    columns = [F.col(f"`{name}`").cast("binary") if name == text_column else F.col(f"`{name}`") for name in names]
    dealt = docs.select(*(c.alias(f"c{n}") for n, c in enumerate(columns)), F.pmod(F.xxhash64(F.col(f"`{id_column}`")), F.lit(blocks)).alias("block"))

    def keys_held(key: tuple, table: pa.Table) -> pa.Table:
        """For each bucket of keys: those in the block, as 32 bits, first the ones that several ids share."""
        _, ids, raw, ends = _block(table, id_at, text_at)
        found = stretches(raw, ends)
        order = np.lexsort((ids[found.row], found.key))
        keys, owners = found.key[order], ids[found.row][order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
        several = np.zeros(int(new.sum()), dtype=bool)
        several[(np.cumsum(new) - 1)[1:][~new[1:] & (owners[1:] != owners[:-1])]] = True
        keys = keys[new]
        rows = [(bucket, key[0].as_py(), _tags(keys[at][several[at]]), _tags(keys[at][~several[at]])) for bucket, at in _grouped(_buckets(keys, blocks))]
        return _table(rows, ["bucket", "block", "shared", "single"])

    def keys_shared(key: tuple, table: pa.Table) -> pa.Table:
        """For each block: which of its keys another document has too, and which of them very many blocks have."""
        shared, single = _read(table["shared"], "<u4"), _read(table["single"], "<u4")
        held = np.concatenate([*shared, *single])
        _, which, counts = np.unique(held, return_inverse=True, return_counts=True)
        wanted = counts > 1
        wanted[which[: sum(map(len, shared))]] = True
        wanted, full = wanted[which], (counts > crowded)[which]
        cuts = np.cumsum([len(tags) for tags in [*shared, *single]])[:-1]
        rows = []
        for block, tags, own, own_full in zip(table["block"].to_pylist() * 2, *(np.split(x, cuts) for x in (held, wanted, full))):
            if own.any():
                rows.append((block, key[0].as_py(), tags[own].tobytes(), tags[own & own_full].tobytes()))
        return _table(rows, ["block", "bucket", "shared", "full"])

    def shared_stretches(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        """The block's stretches under shared keys, by bucket; of equal ones only those of the smallest id.

        The others repeat it, which is settled here: they are sent on under a bucket of the block's own.
        """
        block = key[0].as_py()
        if not table.num_rows or not shared.num_rows:
            return _table([], STRETCHES)
        _, ids, raw, ends = _block(table, id_at, text_at)
        found = stretches(raw, ends)
        combined = lambda column: np.sort(np.concatenate([np.uint64(b) << np.uint64(32) | tags.astype(np.uint64) for b, tags in zip(shared["bucket"].to_pylist(), _read(shared[column], "<u4"))]))
        label = _buckets(found.key, blocks).astype(np.uint64) << np.uint64(32) | found.key >> np.uint64(32)
        keep = np.flatnonzero(np.isin(label, combined("shared")))
        found, full = found.take(keep), np.isin(label[keep], combined("full"))
        if full.any():
            found = _one_by_one(found, full, raw)
        order = np.lexsort((ids[found.row], found.text, found.key))
        found = found.take(order)
        new = np.concatenate([[True], (found.key[1:] != found.key[:-1]) | (found.text[1:] != found.text[:-1])])[: len(order)]
        owners = ids[found.row]
        smallest = owners[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else owners
        repeats, firsts = np.flatnonzero(owners > smallest), np.flatnonzero(owners == smallest)
        rows = [(-1 - block, block, found.start[repeats].tobytes(), found.passages[repeats].tobytes(), b"", b"", b"")] if len(repeats) else []
        text, buckets = raw.tobytes(), _buckets(found.key[firsts], blocks)
        for bucket, at in _grouped(buckets):
            part = found.take(firsts[at])
            joined = b"".join([text[a : a + n + LENGTH - 1] for a, n in zip(part.start.tolist(), part.passages.tolist())])
            rows.append((bucket, block, part.start.tobytes(), part.passages.tobytes(), part.key.tobytes(), ids[part.row].tobytes(), joined))
        return _table(rows, STRETCHES)

    def repeated_stretches(key: tuple, table: pa.Table) -> pa.Table:
        """For each block, the passages that a smaller id has too: first byte of each run in the block, and how many."""
        if key[0].as_py() < 0:
            return table.select(["block", "start", "passages"])
        start, passages, keys, owners = (_read(table[name], kind) for name, kind in (("start", "<i8"), ("passages", "<i8"), ("key", "<u8"), ("id", "<i8")))
        block = np.repeat(table["block"].to_numpy(), [len(s) for s in start])
        start, passages, keys, owners = map(np.concatenate, (start, passages, keys, owners))
        raw = np.frombuffer(b"".join(table["text"].to_pylist()), dtype=np.uint8)
        at, passages_before = _settle(raw, passages, keys, owners)
        rows = [(b, *_runs(start[at[own]] + passages_before[own])) for b, own in _grouped(block[at])]
        return _table(rows, ["block", "start", "passages"])

    def without_repeats(key: tuple, table: pa.Table, repeats: pa.Table) -> pa.Table:
        table, _, raw, ends = _block(table, id_at, text_at)
        change = np.zeros(len(raw) + 1, dtype=np.int32)
        for start, passages in zip(_read(repeats["start"], "<i8"), _read(repeats["passages"], "<i8")):
            np.add.at(change, start, 1)
            np.add.at(change, start + passages + LENGTH - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        kept, removed, spans = [], [], []
        for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
            own = gone[a:b]
            kept.append(raw[a:b][~own].tobytes())
            removed.append(int(own.sum()))
            spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
        sizes = np.diff(ends, prepend=0)
        rest = [table.column(n) for n in carried]
        return pa.table([*rest, pa.array(kept, pa.binary()), pa.array(sizes), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], names=[*(f"c{n}" for n in carried), *new_names])

    new_names = ["kept", "n_bytes", "n_removed", "n_spans"]
    carried = [n for n, name in enumerate(names) if name not in (text_column, *new_names)]
    held = dealt.groupBy("block").applyInArrow(keys_held, "bucket long, block long, shared binary, single binary")
    shared = held.groupBy("bucket").applyInArrow(keys_shared, "block long, bucket long, shared binary, full binary")
    gathered = dealt.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        shared_stretches, "bucket long, block long, start binary, passages binary, key binary, id binary, text binary"
    )
    repeated = gathered.groupBy("bucket").applyInArrow(repeated_stretches, "block long, start binary, passages binary")
    kinds = ", ".join(f"c{n} {docs.schema[n].dataType.simpleString()}" for n in carried)
    result = dealt.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(without_repeats, f"{kinds}, kept binary, n_bytes long, n_removed long, n_spans long")
    return result.toDF(*(names[n] for n in carried), *new_names)


STRETCHES = ["bucket", "block", "start", "passages", "key", "id", "text"]


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    """Rows of whole numbers (``bucket`` and ``block``) and bytes as an Arrow table."""
    kinds = [pa.int64() if name in ("bucket", "block") else pa.binary() for name in names]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * len(names), kinds)], names=names)


def _buckets(keys: np.ndarray, count: int) -> np.ndarray:
    return ((keys & np.uint64(0xFFFFFFFF)) % np.uint64(count)).astype(np.int64)


def _tags(keys: np.ndarray) -> bytes:
    return (keys >> np.uint64(32)).astype("<u4").tobytes()


def _one_by_one(found: Stretches, full: np.ndarray, raw: np.ndarray) -> Stretches:
    """Stretches under crowded keys as single passages, each keyed by a hash of its own text.

    It is not the hash that texts under one key are told apart by: equal passages agree in both, 128 bits.
    """
    some = found.take(full)
    nth = np.arange(some.passages.sum()) - np.repeat(np.cumsum(some.passages) - some.passages, some.passages)
    start = np.repeat(some.start, some.passages) + nth
    key, text = (_text_hashes(raw, start, np.full(len(start), LENGTH), codes) for codes in (OTHER_CODES, BYTE_CODES))
    single = Stretches(np.repeat(some.row, some.passages), start, np.ones(len(start), dtype=np.int64), key, text)
    return Stretches(*map(np.concatenate, zip(found.take(~full), single)))


def _settle(raw: np.ndarray, passages: np.ndarray, keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which passages repeat one of a smaller owner: index of their stretch, and their number within it."""
    lengths = passages + LENGTH - 1
    begin = np.cumsum(lengths) - lengths
    texts = np.concatenate([_text_hashes(raw[begin[a] : begin[b - 1] + lengths[b - 1]], begin[a:b] - begin[a], lengths[a:b]) for a, b in _parts(begin)])
    order = np.lexsort((owners, texts, keys))
    sorted_keys, sorted_texts = keys[order], texts[order]
    new_key = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    new_text = new_key | np.concatenate([[True], sorted_texts[1:] != sorted_texts[:-1]])
    text_of = np.cumsum(new_text) - 1
    firsts = order[new_text]
    texts_of_key = np.bincount(np.cumsum(new_key) - 1, weights=new_text)
    mixed = texts_of_key[np.cumsum(new_key) - 1][new_text] > 1  # different texts share the key
    # The smallest owner of each passage of each distinct text: that of the text, unless others hold it too.
    counts = passages[firsts]
    smallest = np.repeat(owners[firsts], counts)
    if mixed.any():
        chosen, whole = firsts[mixed], raw.tobytes()
        smallest[np.repeat(mixed, counts)] = equal_passages([whole[a : a + n] for a, n in zip(begin[chosen].tolist(), lengths[chosen].tolist())], owners[chosen])
    offsets = np.cumsum(counts) - counts
    own = passages[order]
    nth = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
    repeated = smallest[np.repeat(offsets[text_of], own) + nth] < np.repeat(owners[order], own)
    return np.repeat(order, own)[repeated], nth[repeated]


def _parts(begin: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of stretches with about ``most`` bytes each."""
    edges = [*np.unique(np.searchsorted(begin, np.arange(0, begin[-1] + 1, most))).tolist(), len(begin)]
    return zip(edges, edges[1:])


def _runs(starts: np.ndarray) -> tuple[bytes, bytes]:
    """Passage starts as runs of consecutive ones: first of each run and how many."""
    starts = np.unique(starts)
    first = np.flatnonzero(np.concatenate([[True], np.diff(starts) != 1]))
    return starts[first].tobytes(), np.diff(np.append(first, len(starts))).astype("<i8").tobytes()


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one holds."""
    found = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
