"""Query-log reports: the latest finished queries and the benchmark-run summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.numbers import ratio_half_even, scaled_half_even
from martkit.functions.readable import readable_quantity, readable_quantity_sql, readable_size, readable_size_sql
from martkit.operators._ordering import sort_bounded
from martkit.session import literal_rows

FINISHED = "QueryFinish"

# Benchmark runs are tagged '<prefix>_<q>_<n>' in query_id: three table layouts, two queries.
RUN_PREFIXES = ("person_base", "person_opt", "person_codec")
RUN_LABELS = ("q1", "q2")


def recent_finished_queries(log: DataFrame, k: int = 20) -> DataFrame:
    """The newest ``k`` finished queries with readable memory, rows and bytes; ties by query_id.

    ``orderBy`` next to ``limit`` plans as a top-k (each task keeps its best ``k``), not a full sort.
    """
    latest = (
        log.where(F.col("type") == F.lit(FINISHED))
        .orderBy(F.col("event_time").desc(), F.col("query_id").asc())
        .limit(int(k))
    )
    return latest.select(
        "event_time",
        "query_duration_ms",
        readable_size("memory_usage").alias("mem"),
        readable_quantity("read_rows").alias("read_rows"),
        readable_size("read_bytes").alias("read_bytes"),
        "query",
    )


# Log row types of queries that failed, before or while running.
FAILED = ("ExceptionBeforeStart", "ExceptionWhileProcessing")


def recent_failed_queries(log: DataFrame, k: int = 20) -> DataFrame:
    """The newest ``k`` failed queries (either failure type), ties by query_id, with their type and text.

    A top-k like the finished-queries report: each task keeps its best ``k`` before one final merge.
    """
    latest = (
        log.where(F.col("type").isin(list(FAILED)))
        .orderBy(F.col("event_time").desc(), F.col("query_id").asc())
        .limit(int(k))
    )
    return latest.select("event_time", "type", "query_id", "query_duration_ms", "query")


# Log row types of queries that ran, to their end or until they failed.
RUN = (FINISHED, "ExceptionWhileProcessing")
MINUTE, DAY = 60_000_000, 86_400_000_000  # in microseconds


def query_load_timeline(log: DataFrame) -> DataFrame:
    """``(minute, running_max, memory_max, ended_cnt, failed_cnt)`` for every UTC minute in which a query was running.

    A query runs from its end time minus its duration to its end time, both included, so two that touch in one
    instant overlap. ``running_max`` and ``memory_max`` are the most queries and the most memory at one instant
    of the minute, ``ended_cnt`` and ``failed_cnt`` the queries that ended or failed in it. A row that was logged
    twice counts once.

    Starts and ends are changes of running sums. These are taken within each minute, whose changes are first added
    up by instant, then over the minutes of a day, then over the days, so no task sees more than a minute's
    instants, a day's minutes, or the list of days.
    """
    query = F.sha2("query", 256).alias("query")  # long statements need not be shuffled to be compared
    runs = log.where(F.col("type").isin(*RUN)).select(*(query if c == "query" else c for c in log.columns)).distinct()
    end, duration = F.unix_micros("event_time"), F.greatest(F.coalesce("query_duration_ms", F.lit(0)), F.lit(0)) * 1000
    change = lambda at, running, memory, ended, failed: F.struct(
        at.alias("at"), F.lit(running).cast("long").alias("running"), memory.cast("long").alias("memory"), F.lit(ended).cast("long").alias("ended"), failed.cast("long").alias("failed")
    )
    none, memory = F.lit(0), F.coalesce("memory_usage", F.lit(0))
    changes = runs.select(F.inline(F.array(
        change(end - duration, 1, memory, 0, none), change(end + 1, -1, -memory, 0, none), change(end, 0, none, 1, (F.col("type") != FINISHED).cast("int")),
    ))).where("at IS NOT NULL")
    day_of, minute_of = (F.col("at") - F.pmod("at", F.lit(size)) for size in (DAY, MINUTE))
    days = changes.agg(F.min(day_of).alias("first"), F.max(day_of).alias("last")).where("first IS NOT NULL")
    days = days.select(F.explode(F.sequence("first", "last", F.lit(DAY))).alias("day"))
    minutes = days.select(F.explode(F.sequence("day", F.col("day") + (DAY - MINUTE), F.lit(MINUTE))).alias("at"))
    quiet = minutes.select(F.inline(F.array(change(F.col("at"), 0, none, 0, none))))  # so that minutes without a change count too

    sums = ("running", "memory", "ended", "failed")
    instants = changes.unionByName(quiet).groupBy("at").agg(*(F.sum(c).alias(c) for c in sums)).withColumn("minute", minute_of)
    so_far = Window.partitionBy("minute").orderBy("at")
    instants = instants.select("minute", *sums, *(F.sum(c).over(so_far).alias(f"{c}_now") for c in sums[:2]))
    per_minute = instants.groupBy("minute").agg(*(F.sum(c).alias(c) for c in sums), *(F.max(f"{c}_now").alias(f"{c}_max") for c in sums[:2]))
    per_minute = per_minute.withColumn("day", F.col("minute") - F.pmod("minute", F.lit(DAY)))

    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c, window: F.coalesce(F.sum(c).over(earlier(window)), F.lit(0))
    per_day = per_minute.groupBy("day").agg(F.sum("running").alias("running"), F.sum("memory").alias("memory"))
    per_day = per_day.select("day", *(before(c, Window.orderBy("day")).alias(f"{c}_day") for c in sums[:2]))  # a row for each day
    in_day = Window.partitionBy("day").orderBy("minute")
    carried = per_minute.select("*", *(before(c, in_day).alias(f"{c}_before") for c in sums[:2])).join(per_day, "day")
    most = lambda c: F.col(f"{c}_day") + F.col(f"{c}_before") + F.col(f"{c}_max")
    timeline = carried.select(
        F.timestamp_micros("minute").alias("minute"), most("running").alias("running_max"), most("memory").alias("memory_max"), F.col("ended").alias("ended_cnt"), F.col("failed").alias("failed_cnt")
    )
    return timeline.where("running_max > 0").orderBy("minute")


# What makes a query's shape out of its text, in this order: quoted texts (a doubled quote or a backslash with its
# next character doesn't end one), numbers, white space, lists of values, and lists of rows.
SHAPE_STEPS = (
    (r"(?s)'(?:[^'\\]++|''|\\.)*+(?:'|\\?\z)", "?"),
    (r"(?<![A-Za-z0-9_])[0-9]+(?:\.[0-9]+)?", "?"),
    (r"[ \t\r\n]+", " "),
    (r"^ | $", ""),
    (r"\?(?: *, *\?)++", "?"),
    (r"\(\?\)(?: *, *\(\?\))++", "(?)"),
)


def query_shape(query: Column | str) -> Column:
    """The text of a query without its literals, so that queries which differ only in these look the same."""
    shape = F.col(query) if isinstance(query, str) else query
    for pattern, replacement in SHAPE_STEPS:
        shape = F.regexp_replace(shape, pattern, replacement)
    return shape


def query_digest(log: DataFrame) -> DataFrame:
    """``(shape, runs_cnt, failed_cnt, total_ms, p95_ms)`` per query shape, the most expensive first.

    Counts queries that ran, to their end or until they failed; a row that was logged twice counts once. ``p95_ms``
    is the shortest duration that 95% of the shape's runs don't exceed, taken from its distinct durations.
    """
    text = [F.sha2("query", 256).alias("query"), query_shape("query").alias("shape")]
    runs = log.where(F.col("type").isin(*RUN)).select(*(c for c in log.columns if c != "query"), *text).distinct()
    durations = runs.groupBy("shape", F.col("query_duration_ms").alias("ms")).agg(F.count("*").alias("runs"), F.count_if(F.col("type") != FINISHED).alias("failed"))
    shape = Window.partitionBy("shape")
    reached = 100 * F.sum("runs").over(shape.orderBy("ms")) >= 95 * F.sum("runs").over(shape)
    digest = durations.withColumn("reached", reached).groupBy("shape").agg(
        F.sum("runs").alias("runs_cnt"), F.sum("failed").alias("failed_cnt"), F.sum(F.col("ms") * F.col("runs")).alias("total_ms"), F.min(F.when(F.col("reached"), F.col("ms"))).alias("p95_ms")
    )
    return digest.orderBy(F.desc("total_ms"), "shape")


def query_run_summary(
    log: DataFrame, prefixes: Sequence[str] = RUN_PREFIXES, labels: Sequence[str] = RUN_LABELS
) -> DataFrame:
    """``(prefix, q, avg_ms, avg_mem, avg_read_rows, avg_read_bytes)`` per run pattern ``<prefix>_<q>_%``.

    One scan: each finished row is tagged with every pattern its query_id matches (SQL LIKE, so ``_``
    matches any character), then grouped. Patterns with no match still get a row, with null measures.
    """
    spark = log.sparkSession
    patterns = [(p, q, f"{p}_{q}_%") for p in prefixes for q in labels]
    # one literal LIKE per pattern (compiled once), each giving the pattern's tag or null
    tags = F.array(*[
        F.when(F.col("query_id").like(pat), F.struct(F.lit(p).alias("prefix"), F.lit(q).alias("q")))
        for p, q, pat in patterns
    ])
    any_match = None
    for _, _, pat in patterns:
        cond = F.col("query_id").like(pat)
        any_match = cond if any_match is None else (any_match | cond)
    tagged = (
        log.where((F.col("type") == F.lit(FINISHED)) & any_match)
        .select("query_duration_ms", "memory_usage", "read_rows", "read_bytes", F.explode(tags).alias("tag"))
        .where(F.col("tag").isNotNull())
    )
    wide = "decimal(38,0)"
    sums = tagged.groupBy(F.col("tag.prefix").alias("prefix"), F.col("tag.q").alias("q")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("query_duration_ms").cast(wide)).alias("ms"),
        F.sum(F.col("memory_usage").cast(wide)).alias("mem"),
        F.sum(F.col("read_rows").cast(wide)).alias("rows"),
        F.sum(F.col("read_bytes").cast(wide)).alias("bytes"),
    )
    wanted = literal_rows(spark, ("prefix", "q"), [(p, q) for p, q, _ in patterns])
    joined = wanted.join(F.broadcast(sums), ["prefix", "q"], "left")
    # round first into columns, then format: the formatter reads its input several times
    rounded = joined.select(
        "prefix",
        "q",
        ratio_half_even("ms", "n", 2).alias("avg_ms"),
        scaled_half_even("mem", "n", 0).alias("mem0"),
        scaled_half_even("rows", "n", 0).alias("rows0"),
        scaled_half_even("bytes", "n", 0).alias("bytes0"),
    )
    formatted = rounded.select(
        "prefix",
        "q",
        "avg_ms",
        readable_size("mem0").alias("avg_mem"),
        readable_quantity("rows0").alias("avg_read_rows"),
        readable_size("bytes0").alias("avg_read_bytes"),
    )
    return sort_bounded(formatted, "prefix", "q")


# Reference SQL (DuckDB) over the view query_log.
RECENT_FINISHED_QUERIES_SQL = f"""
SELECT event_time, query_duration_ms, {readable_size_sql('memory_usage')} AS mem,
       {readable_quantity_sql('read_rows')} AS read_rows, {readable_size_sql('read_bytes')} AS read_bytes, query
FROM query_log WHERE type = 'QueryFinish' ORDER BY event_time DESC, query_id LIMIT 20
"""


RECENT_FAILED_QUERIES_SQL = """
SELECT event_time, type, query_id, query_duration_ms, query
FROM query_log WHERE type IN ('ExceptionBeforeStart', 'ExceptionWhileProcessing')
ORDER BY event_time DESC, query_id LIMIT 20
"""


def _half_even_sql(s: str, n: str, scale: int) -> str:
    """DuckDB text of s / n rounded half to even at ``scale`` decimals, as an integer of that scale."""
    unit = 10**scale
    q = f"(({s}) * {unit} // ({n}))"
    r2 = f"(2 * (({s}) * {unit} - {q} * ({n})))"
    return f"(CASE WHEN {r2} > ({n}) OR ({r2} = ({n}) AND {q} % 2 = 1) THEN {q} + 1 ELSE {q} END)"


QUERY_RUN_SUMMARY_SQL = f"""
WITH patterns AS (
  SELECT p.prefix, l.q, p.prefix || '_' || l.q || '_%' AS pattern
  FROM (VALUES ('person_base'), ('person_opt'), ('person_codec')) p(prefix), (VALUES ('q1'), ('q2')) l(q)
), sums AS (
  SELECT pt.prefix, pt.q, count(*)::HUGEINT AS n, sum(query_duration_ms)::HUGEINT AS ms,
         sum(memory_usage)::HUGEINT AS mem, sum(read_rows)::HUGEINT AS rws, sum(read_bytes)::HUGEINT AS byt
  FROM query_log g JOIN patterns pt ON g.query_id LIKE pt.pattern
  WHERE g.type = 'QueryFinish' GROUP BY 1, 2
), avgs AS (
  SELECT pt.prefix, pt.q, s.n,
         {_half_even_sql('s.ms', 's.n', 2)} AS ms100,
         {_half_even_sql('s.mem', 's.n', 0)} AS mem0,
         {_half_even_sql('s.rws', 's.n', 0)} AS rows0,
         {_half_even_sql('s.byt', 's.n', 0)} AS bytes0
  FROM patterns pt LEFT JOIN sums s ON pt.prefix = s.prefix AND pt.q = s.q
)
SELECT prefix, q, ms100::DOUBLE / 100 AS avg_ms, {readable_size_sql('mem0')} AS avg_mem,
       {readable_quantity_sql('rows0')} AS avg_read_rows, {readable_size_sql('bytes0')} AS avg_read_bytes
FROM avgs ORDER BY prefix, q
"""

QUERY_LOAD_TIMELINE_SQL = """
WITH runs AS (
  SELECT epoch_us(event_time) AS e, e - greatest(query_duration_ms, 0) * 1000 AS s, memory_usage AS m, type
  FROM (SELECT DISTINCT * FROM query_log WHERE type IN ('QueryFinish', 'ExceptionWhileProcessing'))
),
minutes AS (SELECT unnest(range((SELECT min(s) // 60000000 FROM runs), (SELECT max(e) // 60000000 FROM runs) + 1)) AS minute),
changes AS (
  SELECT s AS t, 1 AS c, m FROM runs
  UNION ALL SELECT e + 1, -1, -m FROM runs
  UNION ALL SELECT minute * 60000000, 0, 0 FROM minutes
),
instants AS (SELECT t, sum(sum(c)) OVER (ORDER BY t) AS running, sum(sum(m)) OVER (ORDER BY t) AS memory FROM changes GROUP BY t),
ended AS (SELECT e // 60000000 AS minute, count(*) AS n, count_if(type <> 'QueryFinish') AS failed FROM runs GROUP BY 1)
SELECT make_timestamptz(minute * 60000000) AS minute, max(running)::BIGINT AS running_max, max(memory)::BIGINT AS memory_max,
       coalesce(any_value(n), 0)::BIGINT AS ended_cnt, coalesce(any_value(failed), 0)::BIGINT AS failed_cnt
FROM (SELECT t // 60000000 AS minute, running, memory FROM instants) LEFT JOIN ended USING (minute)
GROUP BY minute HAVING max(running) > 0 ORDER BY minute
"""

QUERY_DIGEST_SQL = r"""
WITH runs AS (SELECT DISTINCT * FROM query_log WHERE type IN ('QueryFinish', 'ExceptionWhileProcessing')),
plain AS (
  SELECT *, regexp_replace(regexp_replace(query, $$'([^'\\]|''|\\.)*('|\\?$)$$, '?', 'gs'), '(^|[^A-Za-z0-9_])[0-9]+(\.[0-9]+)?', '\1?', 'g') AS text FROM runs
),
shaped AS (
  SELECT *, regexp_replace(regexp_replace(trim(regexp_replace(text, '[ \t\r\n]+', ' ', 'g'), ' '), '\?( *, *\?)+', '?', 'g'), '\(\?\)( *, *\(\?\))+', '(?)', 'g') AS shape
  FROM plain
)
SELECT shape, count(*)::BIGINT AS runs_cnt, count_if(type <> 'QueryFinish')::BIGINT AS failed_cnt, sum(query_duration_ms)::BIGINT AS total_ms,
       list_sort(list(query_duration_ms))[(95 * count(*) + 99) // 100] AS p95_ms
FROM shaped GROUP BY shape ORDER BY total_ms DESC, shape
"""
