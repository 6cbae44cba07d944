"""Document fingerprints from the terms that tell texts apart (I-Match).

Terms in very many or very few documents say little or change easily, so only those within a band of inverse
document frequency count. Their sorted hashes are hashed again for several random subsets of these terms:
an edit changes the subsets that hold an edited term and leaves the others. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of all documents that a counted term is in. At most (distinct terms a document) / LEAST_SHARE terms
#: reach the least share, on average, so the list of them has a bound that does not grow with the corpus.
LEAST_SHARE, MOST_SHARE = 0.001, 0.02
#: Random subsets: so many series, each of subsets with a half, a quarter and so on of the terms.
SERIES, HALVINGS = 4, 7
PART = 8
NO_TERMS = "0" * PART


def _terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    return F.transform(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-/:-@\[-`{-\x7F]+")), lambda word: F.xxhash64(word))


def band_terms(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``(term)``: hashes of the words within the band of document frequency, over all of ``docs``."""
    count = docs.count()
    found = docs.select(F.explode(_terms(F.col(text_column))).alias("term")).groupBy("term").count()
    return found.where((F.col("count") >= LEAST_SHARE * count) & (F.col("count") <= max(1, MOST_SHARE * count))).select("term")


def fingerprints(texts: DataFrame, terms: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """``(*keys, fingerprint)``, one row for each distinct combination of keys and text.

    Equal texts have equal fingerprints. A text without any of ``terms`` (as from ``band_terms``) gets one
    from its whole content; a null text counts as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = texts.select(*(F.col(key).alias(f"k{n}") for n, key in enumerate(keys)), F.xxhash64(text).alias("text_hash"), F.explode(_terms(text)).alias("term"))
    known = F.broadcast(terms.select(F.col("term").alias("known")))  # bounded, see LEAST_SHARE
    found = rows.join(known, rows["term"] == known["known"], "left").groupBy(*rows.columns[:-1]).agg(F.sort_array(F.collect_list("known")).alias("terms"))
    digest = lambda hashed: F.lower(F.lpad(F.right(F.hex(hashed), F.lit(PART)), PART, "0"))
    parts = []
    for series in range(SERIES):
        for halvings in range(1, HALVINGS + 1):
            mask = (1 << halvings) - 1 << 12 * series
            chosen = F.filter("terms", lambda term: term.bitwiseAND(F.lit(mask).cast("long")) == 0)
            parts.append(F.transform(F.array(chosen), lambda own: F.when(F.size(own) == 0, NO_TERMS).otherwise(digest(F.xxhash64(own))))[0])
    whole = F.repeat(digest(F.col("text_hash")), F.lit(SERIES * HALVINGS))
    fingerprint = F.when(F.size("terms") == 0, whole).otherwise(F.concat(*parts))
    return found.select(*(F.col(f"k{n}").alias(key) for n, key in enumerate(keys)), fingerprint.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the subsets with terms in either fingerprint on which both agree, from 0 to 1; equal ones have 1."""
    part = lambda text, n: F.substring(text, PART * n + 1, PART)
    equal, used = F.lit(0), F.lit(0)
    for n in range(SERIES * HALVINGS):
        same = part(a, n) == part(b, n)
        equal += (same & (part(a, n) != NO_TERMS)).cast("int")
        used += (~same | (part(a, n) != NO_TERMS)).cast("int")
    return F.when(a == b, 1.0).otherwise(F.coalesce(equal / F.nullif(used, F.lit(0)), F.lit(0.0)))
