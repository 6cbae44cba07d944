"""Row counts: per labelled copy of a replicated table, and per table after a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators._ordering import sort_bounded


def copy_row_counts(copies: DataFrame, label: str = "host") -> DataFrame:
    """``(host, rows_cnt)`` for each copy label, in label order, to reveal a copy that lags. No repair."""
    return copies.groupBy(label).agg(F.count(F.lit(1)).alias("rows_cnt")).orderBy(label)


def labelled_row_counts(copies: Mapping[str, DataFrame], label: str = "host") -> DataFrame:
    """``(host, rows_cnt)`` for copies of one table stored apart (a path or table per copy), in label order."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows_cnt")).select(F.lit(name).alias(label), "rows_cnt") for name, df in copies.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy(label)


def repaired_copies(copies: DataFrame, copy_col: str = "host") -> DataFrame:
    """All copies of a replicated table brought up to date: each holds every event as often as the fullest copy did.

    Repeats are counted before anything is compared, so a frequent event is one row until the end. The
    result has copies x events rows by its nature; the names of the copies are the small side.
    """
    event = [c for c in copies.columns if c != copy_col]
    held = copies.groupBy(copy_col, *event).agg(F.count(F.lit(1)).alias("times"))
    fullest = held.groupBy(*event).agg(F.max("times").alias("times"))
    repeated = fullest.crossJoin(copies.select(copy_col).distinct()).withColumn("occurrence", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return repeated.select(*copies.columns)


MINUTE = 60_000_000  # in microseconds


def copy_difference_ranges(copies: DataFrame, label: str = "host", key: Sequence[str] = ("ts", "contractid", "userid"), time_col: str = "ts") -> DataFrame:
    """``(host, range_start, range_end, missing_rows)``: runs of minutes in each of which a copy lacks events.

    A copy lacks an event as often as the fullest copy holds it more. First every copy gives a digest of each
    minute, a row count and two checksums that count repeats. Where all digests of a minute agree, so do its
    events; only minutes that differ are compared event by event. Copies in sync are thus compared by one small
    row for each minute.
    """
    at = F.unix_micros(time_col)
    events = copies.select(label, *key, (at - F.pmod(at, F.lit(MINUTE))).alias("minute"))
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *key).cast("decimal(38,0)"))
    digests = events.groupBy(label, "minute").agg(F.count("*").alias("rows"), total(1).alias("a"), total(2).alias("b"))
    hosts = copies.agg(F.collect_set(label)).scalar()  # the names of the copies
    compared = digests.groupBy("minute").agg(F.count("*").alias("hosts"), F.count_distinct("rows", "a", "b").alias("digests"))
    differing = compared.where((F.col("digests") > 1) | (F.col("hosts") < F.size(hosts))).select("minute")
    held = events.join(differing, "minute", "left_semi").groupBy("minute", *key, label).agg(F.count("*").alias("times"))
    fullest = held.groupBy("minute", *key).agg(F.max("times").alias("times")).groupBy("minute").agg(F.sum("times").alias("full"))
    lacking = fullest.select("minute", "full", F.explode(hosts).alias(label)).join(digests.select(label, "minute", "rows"), [label, "minute"], "left")
    lacking = lacking.select(label, "minute", (F.col("full") - F.coalesce("rows", F.lit(0))).alias("missing")).where("missing > 0")
    place = F.row_number().over(Window.partitionBy(label).orderBy("minute"))  # over minutes, not events
    runs = lacking.withColumn("run", F.col("minute") - place.cast("long") * F.lit(MINUTE)).groupBy(label, "run")
    found = runs.agg(F.min("minute").alias("first"), F.max("minute").alias("last"), F.sum("missing").alias("missing_rows"))
    return found.select(
        label, F.timestamp_micros("first").alias("range_start"), F.timestamp_micros(F.col("last") + MINUTE).alias("range_end"), "missing_rows"
    ).orderBy(label, "range_start")


def multiset_difference(stored: DataFrame, current: DataFrame) -> DataFrame:
    """One row ``(stored_rows, current_rows, missing_rows, extra_rows)``: how two tables with the same columns differ.

    Rows compare in all columns, nulls equal; a row that one table holds more often differs by the surplus.
    Equal rows are counted before they meet, so a frequent row is no more work than a rare one.
    """
    sides = stored.withColumn("side", F.lit(1)).union(current.withColumn("side", F.lit(-1)))
    surplus = sides.groupBy(*stored.columns).agg(F.sum("side").alias("surplus"), F.count_if(F.col("side") == 1).alias("stored"), F.count_if(F.col("side") == -1).alias("current"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    return surplus.agg(
        total("stored").alias("stored_rows"), total("current").alias("current_rows"),
        total(F.greatest(-F.col("surplus"), F.lit(0))).alias("missing_rows"), total(F.greatest("surplus", F.lit(0))).alias("extra_rows"),
    )


def table_row_counts(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """``(table, rows)`` for named tables in the order given; an empty table gives 0.

    Each count is a global aggregate (one row per table), so the union is as long as the list of names.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(i).alias("pos"), F.lit(name).alias("table"), "rows")
        for i, (name, df) in enumerate(tables)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return sort_bounded(out, "pos").select("table", "rows")


# The eight raw tables, in load order.
RAW_TABLES = (
    "title_staging", "price_bars", "metric_rows", "person_rows",
    "contract_copies", "ingest_rows", "query_log", "text_lines",
)

# Reference SQL (DuckDB) over the views of the raw tables.
COPY_ROW_COUNTS_SQL = "SELECT host, count(*)::BIGINT AS rows_cnt FROM contract_copies GROUP BY host ORDER BY host"

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i} AS pos, '{name}' AS \"table\", count(*)::BIGINT AS \"rows\" FROM {name}" for i, name in enumerate(RAW_TABLES)
)
TABLE_ROW_COUNTS_SQL = f'SELECT "table", "rows" FROM ({TABLE_ROW_COUNTS_SQL}) ORDER BY pos'


def copy_missing_events(copies: DataFrame, label: str = "host", key: Sequence[str] = ("ts", "contractid", "userid")) -> DataFrame:
    """``(host, rows_cnt, missing_events)``: per copy, how many event rows it lacks against the fullest copy.

    For each event (same ``key``) the fullest copy holds it ``m`` times; a copy holding it ``c`` times
    (0 when absent) lacks ``m - c``. Summed over events this is ``sum(m) - rows_cnt``, so the report needs
    two aggregations (the total is a scalar subquery) and no pairing of copies with events: events are grouped by their full key, which
    spreads even a contract holding a large share of all events over many groups.
    """
    per_copy = copies.groupBy(*key, label).agg(F.count(F.lit(1)).alias("c"))
    full_rows = per_copy.groupBy(*key).agg(F.max("c").alias("m")).agg(F.sum("m")).scalar()
    rows = copies.groupBy(label).agg(F.count(F.lit(1)).alias("rows_cnt"))
    return rows.select(label, "rows_cnt", (full_rows - F.col("rows_cnt")).cast("bigint").alias("missing_events")).orderBy(label)


COPY_MISSING_EVENTS_SQL = """
WITH per_copy AS (SELECT ts, contractid, userid, host, count(*) AS c FROM contract_copies GROUP BY ALL),
fullest AS (SELECT sum(m) AS full_rows FROM (SELECT max(c) AS m FROM per_copy GROUP BY ts, contractid, userid)),
rows AS (SELECT host, count(*)::BIGINT AS rows_cnt FROM contract_copies GROUP BY host)
SELECT host, rows_cnt, (full_rows - rows_cnt)::BIGINT AS missing_events FROM rows, fullest ORDER BY host
"""

REPAIRED_COPIES_SQL = """
WITH held AS (SELECT host, ts, contractid, userid, count(*) AS times FROM contract_copies GROUP BY ALL),
fullest AS (SELECT ts, contractid, userid, max(times) AS times FROM held GROUP BY ALL)
SELECT host, ts, contractid, userid
FROM (SELECT *, unnest(range(times)) AS occurrence FROM fullest), (SELECT DISTINCT host FROM contract_copies)
"""

COPY_DIFFERENCE_RANGES_SQL = """
WITH held AS (SELECT host, ts, contractid, userid, count(*) AS times FROM contract_copies GROUP BY ALL),
fullest AS (SELECT ts, contractid, userid, max(times) AS times FROM held GROUP BY ALL),
lacking AS (
  SELECT h.host, epoch_us(f.ts) // 60000000 AS minute, sum(f.times - coalesce(held.times, 0)) AS missing
  FROM fullest f CROSS JOIN (SELECT DISTINCT host FROM contract_copies) h
  LEFT JOIN held ON held.host = h.host AND held.ts = f.ts AND held.contractid = f.contractid AND held.userid = f.userid
  GROUP BY ALL HAVING missing > 0
),
runs AS (SELECT *, minute - row_number() OVER (PARTITION BY host ORDER BY minute) AS run FROM lacking)
SELECT host, make_timestamptz(min(minute) * 60000000) AS range_start, make_timestamptz((max(minute) + 1) * 60000000) AS range_end,
       sum(missing)::BIGINT AS missing_rows
FROM runs GROUP BY host, run ORDER BY host, range_start
"""
