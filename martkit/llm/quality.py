"""Quality rules that clean a text line by line before they judge it.

Lines that are navigation, boilerplate or mostly symbols are removed. A document is rejected when it
loses too much that way, has too few words or repeats itself. All of it is DataFrame work within a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm._common import let, read_table

SPACE = r" \t-\r"
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEATED_RUN = 5
#: Share of a text's characters that its good lines must hold.
LEAST_KEPT = 0.5

#: A line with three separators between items is a menu or a trail of links.
NAVIGATION = r"\s[|>»›·•]\s[^|>»›·•]*\s[|>»›·•]\s[^|>»›·•]*\s[|>»›·•](\s|$)"
#: Marks that prose uses rarely; a line in which they make up over a tenth is decoration, code or shouting.
MARKS = r"[#*$%&|<>=~^_{}\[\]\\!]"
MOST_MARKS = 0.1
#: Notices, copyright marks and addresses of web pages. A line fails if they make up at least BOILERPLATE_SHARE of it,
#: so prose that happens to say "read more" stays.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|privacy policy|terms of (use|service)|cookie (policy|settings)|we use cookies|enable javascript"
    r"|click here|read more|sign up|log in|subscribe to our|share on|powered by|back to top|skip to content)\b"
    r"|(©|\(c\)) ?(19|20)[0-9]{2}|\bhttps?://[^ ]+"
)
BOILERPLATE_SHARE = 0.3


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, boilerplate or mostly marks. Empty lines pass."""
    found = lambda pattern: F.length(line) - F.length(F.regexp_replace(line, pattern, ""))
    boilerplate = line.rlike(BOILERPLATE) & (found(BOILERPLATE) >= BOILERPLATE_SHARE * F.length(line))
    return line.rlike(NAVIGATION) | boilerplate | (found(MARKS) > MOST_MARKS * F.length(line))


def words_in_repeats(words: Column) -> Column:
    """How many words stand in a run of five words that occurs twice or more, the first time included."""
    hashed = F.transform(words, lambda word: F.xxhash64(word))
    runs = lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - REPEATED_RUN), lambda i: F.xxhash64(*(h[i + k] for k in range(REPEATED_RUN))))

    def covered(found: Column) -> Column:
        """Words under the repeated runs: sort the runs by hash, keep those beside an equal one, add up their gaps."""
        ordered = F.sort_array(F.transform(found, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        repeated = let(ordered, lambda o: F.filter(o, lambda x, i: F.coalesce(F.get(o, i - 1)["run"] == x["run"], F.lit(False)) | F.coalesce(F.get(o, i + 1)["run"] == x["run"], F.lit(False))))
        places = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        gaps = let(places, lambda p: F.transform(p, lambda at, i: F.least(F.lit(REPEATED_RUN), F.coalesce(F.get(p, i + 1) - at, F.lit(REPEATED_RUN)))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    several = let(let(hashed, runs), lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)))
    return F.when(F.size(words) <= REPEATED_RUN, 0).otherwise(several)


def judged(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with a struct ``quality`` that measures and judges each text, row by row.

    Its fields are ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept`` and
    ``cleaned``, the text without its failing lines. A null text has no words and fails. A column of ``docs`` that
    is named ``quality`` already is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    parts = docs.withColumn("quality", F.struct(text.alias("text"), F.split(text, f"[{SPACE}]+").alias("split"), F.split(text, "\n").alias("lines")))
    text, lines = F.col("quality.text"), F.col("quality.lines")
    words = F.filter("quality.split", lambda word: word != "")
    good = F.array_join(F.filter(lines, lambda line: ~line_fails(line)), "\n")
    parts = parts.withColumn("quality", F.struct(text.alias("text"), lines.alias("lines"), words.alias("words"), good.alias("cleaned")))
    words, cleaned = F.col("quality.words"), F.col("quality.cleaned")
    with_words = F.filter(lines, lambda line: line.rlike(f"[^{SPACE}]"))
    measured = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(with_words, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        words_in_repeats(words).cast("long").alias("n_repeat_words"),
        (F.length(cleaned) >= LEAST_KEPT * F.length(text)).alias("enough"),
        cleaned.alias("cleaned"),
    )
    parts = parts.withColumn("quality", measured)
    of = lambda name: F.col(f"quality.{name}")
    failed = (of("n_words") < LEAST_WORDS) | (100 * of("n_repeat_words") > MOST_REPEATED_PERCENT * of("n_words"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return parts.withColumn("quality", F.struct(*(of(n).alias(n) for n in names), failed.alias("base_failed"), (~failed & of("enough")).alias("kept"), of("cleaned").alias("cleaned")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    found = judged(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "quality.*").drop("cleaned")
