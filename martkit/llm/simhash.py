"""Near-duplicate documents by SimHash: fingerprints that differ in few bits, found by multi-index hashing.

A fingerprint has a bit set where over half of the document's word-shingle hashes have it set. To find
all pairs within ``max_distance`` bits without comparing all, the 64 bits are cut into segments. Two close
fingerprints must be very close in one segment at least, so every fingerprint is filed, segment by segment,
under all values within one bit of its own; pairs that meet are then compared over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm._common import read_table, stored
from martkit.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints with one value of a segment beyond which they are linked through shared neighbours.
CROWDED = 1024


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one UTF-8 text, as a signed integer; zero for a text without words."""
    words = (text or b"").lower().split()  # of bytes: lower-cases A-Z and splits at ASCII white space only
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    if len(words) > shingle_words:
        starts = np.concatenate([[0], ends[:-shingle_words] + 1]).tolist()
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())]
    else:
        hashes = [xxhash.xxh64_intdigest(joined, 42)]
    return _majority_bits(np.array(hashes, dtype=">u8"))


def _majority_bits(hashes: np.ndarray) -> int:
    set_in = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 255):  # so many rows of 0 and 1 add up within a byte
        bits = np.unpackbits(hashes[at : at + 255].view(np.uint8).reshape(-1, 8), axis=1)
        set_in += bits.view(np.uint64).sum(axis=0).view(np.uint8)
    return int(np.packbits(set_in * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint long)`` for every row of ``docs``; a null text counts as empty."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, shingle_words) for text in _values(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(of_batches, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _values(column: pa.Array) -> Iterator[bytes | None]:
    """The values one by one, so that a batch of long texts is not held twice."""
    return (value.as_py() for value in column)


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values at most ``max_distance`` (even) bits apart.

    Each pair is found under one value of one segment and returned once. Where more than ``crowded``
    fingerprints have the same value, their pairs would outnumber them by far; what is filed there is
    linked instead to the smallest one with which they share a neighbour at half the distance, which joins
    the same fingerprints into the same groups with links in proportion to the fingerprints.
    """
    if max_distance % 2 or not 0 <= max_distance < 64:
        raise ValueError("max_distance must be an even number of bits below 64")
    segments = _segments(max_distance)
    places = F.array(*(
        F.struct(F.lit(n).alias("segment"), F.lit(low).alias("low"), F.lit(_signed((1 << bits) - 1)).alias("mask"), F.lit(flip).alias("flip"), F.lit(_signed(1 << flip - 1 if flip else 0)).alias("flip_mask"))
        for n, (low, bits, reach) in enumerate(segments) for flip in range(bits + 1 if reach else 1)
    ))
    filed = (
        prints.select("fingerprint").distinct().select("fingerprint", F.explode(places).alias("at"))
        .select("fingerprint", "at.segment", "at.flip", F.expr("(shiftrightunsigned(fingerprint, at.low) & at.mask) ^ at.flip_mask").alias("value"))
    )
    full = filed.where("flip = 0").groupBy("segment", "value").count().where(F.col("count") > crowded).select("segment", "value")
    any_full = not full.isEmpty()
    rest = filed.join(full, ["segment", "value"], "left_anti") if any_full else filed
    a = rest.select("segment", "value", F.col("fingerprint").alias("a"), F.col("flip").alias("flip_a"))
    b = rest.select("segment", "value", F.col("fingerprint").alias("b"), F.col("flip").alias("flip_b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    once = F.lit(False)
    for n, (_, _, reach) in enumerate(segments):
        here = F.col("flip_a") == 0 if reach < 2 else (F.col("flip_a") == 0) | (F.col("flip_a") < F.col("flip_b"))
        for low, bits, earlier_reach in segments[:n]:
            here &= F.bit_count(differing.bitwiseAND(F.lit(_signed((1 << bits) - 1 << low)))) > earlier_reach
        once |= (a["segment"] == n) & here
    # Spark takes the filed rows for as few as the fingerprints and might broadcast them: ask for a merge join.
    pairs = a.join(b.hint("merge"), (a["segment"] == b["segment"]) & (a["value"] == b["value"]) & (F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_distance) & once)
    if not any_full:
        return pairs.select("a", "b")
    return pairs.select("a", "b").union(_shared_neighbours(filed.join(full, ["segment", "value"], "left_semi").select("fingerprint").distinct(), max_distance // 2))


def _segments(max_distance: int) -> list[tuple[int, int, int]]:
    """``(lowest bit, bits, reach)`` of each segment: two values within ``max_distance`` are within reach in one.

    If they differed by more than its reach in every segment, they would differ by over ``max_distance``
    in all. Filing both sides under values one bit away reaches two bits, which sets the number of segments.
    """
    count = max_distance // 3 + 1
    spare = max_distance - count + 1
    edges = [64 * n // count for n in range(count + 1)]
    return [(low, high - low, spare // count + (n >= count - spare % count)) for n, (low, high) in enumerate(zip(edges, edges[1:]))]


def _shared_neighbours(prints: DataFrame, radius: int) -> DataFrame:
    near = prints.select("fingerprint", F.col("fingerprint").alias("value"), F.lit(65).alias("last"))
    for _ in range(radius):  # flips one more bit, below the last one, or none
        near = near.select("fingerprint", "value", F.explode(F.sequence(F.lit(0), F.greatest(F.col("last") - 1, F.lit(0)))).alias("last"))
        near = near.withColumn("value", F.expr("value ^ if(last > 0, shiftleft(1L, last - 1), 0L)"))
    lowest = near.groupBy("value").agg(F.min("fingerprint").alias("a"))
    return near.join(lowest.hint("merge"), "value").where("a < fingerprint").select("a", F.col("fingerprint").alias("b")).distinct()


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >= 1 << 63 else bits


def near_duplicates(
    spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row: its fingerprint in hex and the smallest id it is linked to.

    Rows are linked, directly or through others, when their fingerprints differ in at most
    ``max_distance`` bits. Null and empty texts have fingerprint zero and are linked like any other. Rows
    that share an id count as one document. A row without id gets its group's smallest id, null if none
    has one. No documents give no rows.
    """
    prints = stored(spark, fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    ends_a = firsts.select(F.col("fingerprint").alias("a"), F.col("first").alias("first_a"))
    ends_b = firsts.select(F.col("fingerprint").alias("b"), F.col("first").alias("first_b"))
    links = close_pairs(prints, max_distance).join(ends_a, "a").join(ends_b, "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    components = connected_components(spark, links)
    groups = firsts.join(components, firsts["first"] == components["node"], "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, by four-word shingles and at most four bits."""
    return near_duplicates(spark, read_table(spark, tables_dir, "documents"))
