"""Word counting over lines of text.

A word is a maximal run of characters other than space, tab, line feed, carriage return and form feed.
Case and punctuation are kept, so 'Data', 'data' and 'data.' are three words. Counting combines on each
task before the shuffle, so a word as common as 'the' costs one row per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The separators: space, tab, line feed, carriage return and form feed; nothing else splits words.
WORD_PATTERN = r"[^ \t\n\r\f]+"


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(word, cnt)`` for every distinct word of the lines; empty and blank lines give no words."""
    words = lines.select(F.explode(F.regexp_extract_all(F.col(column), F.lit(WORD_PATTERN), 0)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_index(lines: DataFrame) -> DataFrame:
    """``(word, file_name, cnt, lines_cnt, first_line)``: in which files each word occurs, how often and where first.

    ``lines`` has ``file_name``, ``line_no`` and ``value``. Words are first counted per line, which keeps the
    second step small however common a word is.
    """
    words = lines.select("file_name", "line_no", F.explode(F.regexp_extract_all(F.col("value"), F.lit(WORD_PATTERN), 0)).alias("word"))
    per_line = words.groupBy("word", "file_name", "line_no").agg(F.count(F.lit(1)).alias("c"))
    return per_line.groupBy("word", "file_name").agg(
        F.sum("c").alias("cnt"), F.count(F.lit(1)).alias("lines_cnt"), F.min("line_no").cast("bigint").alias("first_line")
    )


def word_occurrences(counts: DataFrame, word: str) -> DataFrame:
    """Exactly one row ``(cnt)``: the count of the word equal to ``word``, or 0 when it is absent."""
    return counts.where(F.col("word") == F.lit(word)).agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("cnt"))


# Reference SQL (DuckDB) over the view text_lines.
WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

WORD_OCCURRENCES_SQL = r"""
SELECT coalesce(sum(cnt), 0)::BIGINT AS cnt FROM (
  SELECT word, count(*)::BIGINT AS cnt
  FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
  GROUP BY word
) WHERE word = 'the'
"""

WORD_INDEX_SQL = r"""
SELECT word, file_name, count(*)::BIGINT AS cnt, count(DISTINCT line_no)::BIGINT AS lines_cnt, min(line_no)::BIGINT AS first_line
FROM (SELECT file_name, line_no, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word, file_name
"""
