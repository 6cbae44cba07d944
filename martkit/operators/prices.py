"""Daily price series: the six price marts.

Every mart groups by company first, so map-side partial aggregation shrinks the data before the shuffle;
the windows run over those small per-company aggregates, never over raw rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Companies whose returns are compared together with those of as many others.
COMPARED_TOGETHER = 256


def avg_close_per_company(prices: DataFrame) -> DataFrame:
    """``(name, avg_close, days_cnt)`` over non-null closes, highest mean first."""
    return (
        prices.where(F.col("close").isNotNull())
        .groupBy("name")
        .agg(F.avg("close").alias("avg_close"), F.count(F.lit(1)).alias("days_cnt"))
        .orderBy(F.col("avg_close").desc(), F.col("name").asc())
    )


def max_volume_day(prices: DataFrame) -> DataFrame:
    """``(name, date, volume, close)``: each company's highest-volume day, the earliest date on ties.

    A minimum over ``(-volume, date, close)`` per company: aggregated partially before the shuffle.
    """
    pick = F.min(F.struct((-F.col("volume")).alias("neg_volume"), F.col("date"), F.col("close"))).alias("pick")
    return (
        prices.where(F.col("volume").isNotNull())
        .groupBy("name")
        .agg(pick)
        .select("name", F.col("pick.date").alias("date"), (-F.col("pick.neg_volume")).alias("volume"), F.col("pick.close").alias("close"))
        .orderBy("name")
    )


def quarterly_growth(prices: DataFrame) -> DataFrame:
    """Mean close per ``(name, year, quarter)`` against the company's previous quarter present.

    ``growth_pct = (avg_close - prev_avg_close) * 100 / prev_avg_close``, unrounded; the first quarter of
    each company and quarters after a zero mean are dropped.
    """
    quarters = (
        prices.where(F.col("close").isNotNull())
        .groupBy("name", F.year("date").alias("year"), F.quarter("date").alias("quarter"))
        .agg(F.avg("close").alias("avg_close"))
    )
    previous = F.lag("avg_close", 1).over(Window.partitionBy("name").orderBy("year", "quarter"))
    return (
        quarters.withColumn("prev_avg_close", previous)
        .where(F.col("prev_avg_close").isNotNull() & (F.col("prev_avg_close") != 0))
        .withColumn("growth_pct", (F.col("avg_close") - F.col("prev_avg_close")) * 100 / F.col("prev_avg_close"))
        .select(
            "name", F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"),
            "avg_close", "prev_avg_close", "growth_pct",
        )
        .orderBy("name", "year", "quarter")
    )


def top5_by_volume(prices: DataFrame, min_days: int = 100, k: int = 5) -> DataFrame:
    """``(name, avg_volume, days_cnt)``: the ``k`` highest mean volumes among companies with ``min_days`` days.

    The mean is the exact integer sum divided by the count.
    """
    return (
        prices.where(F.col("volume").isNotNull())
        .groupBy("name")
        .agg(F.sum(F.col("volume").cast("decimal(38,0)")).alias("volume_sum"), F.count(F.lit(1)).alias("days_cnt"))
        .where(F.col("days_cnt") >= F.lit(min_days))
        .select("name", (F.col("volume_sum").cast("double") / F.col("days_cnt")).alias("avg_volume"), "days_cnt")
        .orderBy(F.col("avg_volume").desc(), F.col("name").asc())
        .limit(int(k))
    )


def volatility_comparison(prices: DataFrame, threshold: float = 10.0, min_days: int = 100) -> DataFrame:
    """``(segment, name, volatility, days_cnt)``: HIGH when the population deviation of close is at least ``threshold``.

    One grouping labels both segments, instead of one scan per segment joined by a union.
    """
    per_name = (
        prices.where(F.col("close").isNotNull())
        .groupBy("name")
        .agg(F.stddev_pop("close").alias("volatility"), F.count(F.lit(1)).alias("days_cnt"))
        .where(F.col("days_cnt") >= F.lit(min_days))
    )
    segment = F.when(F.col("volatility") >= F.lit(float(threshold)), F.lit("HIGH")).otherwise(F.lit("LOW"))
    return per_name.select(segment.alias("segment"), "name", "volatility", "days_cnt").orderBy(
        F.col("segment").asc(), F.col("volatility").desc(), F.col("name").asc()
    )


def monthly_summary_with_avg(prices: DataFrame) -> DataFrame:
    """Monthly statistics per company next to the company's overall mean close.

    The overall mean is combined from the monthly sums and counts with a window over the (small) monthly
    rows of each company: the same value as joining a second per-company aggregate, with one scan.
    """
    monthly = prices.groupBy("name", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days_cnt"),
        F.avg("close").alias("avg_close"),
        F.sum("volume").alias("total_volume"),
        F.sum("close").alias("close_sum"),
        F.count("close").alias("close_cnt"),
    )
    by_name = Window.partitionBy("name")
    overall = F.try_divide(F.sum("close_sum").over(by_name), F.sum("close_cnt").over(by_name).cast("double"))
    return (
        monthly.withColumn("overall_avg_close", overall)
        .select("name", "month", "days_cnt", "avg_close", "total_volume", "overall_avg_close")
        .orderBy("name", "month")
    )


def price_drawdown(bars: DataFrame) -> DataFrame:
    """Each company's deepest fall from an earlier high close, and the first day the price was back there.

    Closes that are null, not finite or not above 0 are ignored, and days are compared, so repeated rows
    change nothing. Companies whose close never fell are absent.
    """
    usable = (F.col("close") > 0) & (F.col("close") < float("inf"))
    days = bars.where(usable).groupBy("name", "date").agg(F.min("close").alias("low"), F.max("close").alias("high"))
    before = Window.partitionBy("name").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    # The highest earlier close; of equal ones the earliest day, whose negated number is the largest.
    peak = F.max(F.struct("high", (-F.unix_date("date")).alias("day"))).over(before)
    falls = days.withColumn("peak", peak).withColumn("left", F.col("low") / F.col("peak.high")).where("left < 1")
    deepest = falls.groupBy("name").agg(F.min(F.struct("left", "date", "low", "peak")).alias("fall"))
    back = (
        days.join(deepest, "name")
        .groupBy("name", "fall")
        .agg(F.min(F.when((F.col("date") > F.col("fall.date")) & (F.col("high") >= F.col("fall.peak.high")), F.col("date"))).alias("recovery_date"))
    )
    return back.select(
        "name",
        F.date_from_unix_date(-F.col("fall.peak.day")).alias("peak_date"),
        F.col("fall.peak.high").alias("peak_close"),
        F.col("fall.date").alias("trough_date"),
        F.col("fall.low").alias("trough_close"),
        ((1 - F.col("fall.left")) * 100).alias("drawdown_pct"),
        "recovery_date",
    ).orderBy("name")


def daily_returns(prices: DataFrame) -> DataFrame:
    """``(name, date, change)``: natural logarithm of each close over the company's close before it.

    Closes that are null, not finite or not above zero are ignored; of several on a date the highest counts.
    """
    usable = (F.col("close") > 0) & (F.col("close") < float("inf"))  # NaN is above every number
    days = prices.where(usable).groupBy("name", "date").agg(F.max("close").alias("close"))
    before = F.lag("close").over(Window.partitionBy("name").orderBy("date"))
    return days.select("name", "date", F.log(F.col("close") / before).alias("change")).where("change IS NOT NULL")


def price_co_movement(prices: DataFrame, min_days: int = 100, together: int = COMPARED_TOGETHER) -> DataFrame:
    """``(name_1, name_2, days_cnt, correlation)``: how closely the daily returns of each two companies move together.

    The Pearson correlation over the dates on which both have returns, for pairs with at least ``min_days`` of them;
    pairs in which one company's returns are all equal on these dates have none. Companies are dealt into blocks of
    about ``together``, and each two blocks are compared in one step by products of their (company x date) matrices,
    so no row is made for a pair's single dates.
    """
    series = daily_returns(prices).groupBy("name").agg(F.array_sort(F.collect_list(F.struct(F.unix_date("date").alias("day"), "change"))).alias("days"))
    series = series.select("name", F.col("days.day").alias("day"), F.col("days.change").alias("change"))
    blocks = 1 + prices.select("name").distinct().count() // together
    block = F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int")
    # A block meets itself and each other block once: under the pair (lower, higher).
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    dealt = series.withColumn("block", block).withColumn("other", F.explode(others))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        in_low = (rows["block"] == key[0]).to_numpy()
        return _correlations(rows[in_low], rows[~in_low] if key[0] != key[1] else rows[in_low], key[0] == key[1], min_days)

    return dealt.groupBy("low", "high").applyInPandas(compare, "name_1 string, name_2 string, days_cnt long, correlation double").orderBy("name_1", "name_2")


def _correlations(left: pd.DataFrame, right: pd.DataFrame, same: bool, min_days: int) -> pd.DataFrame:
    """Correlations between the series of two blocks, or between those of one."""
    days = np.unique(np.concatenate([*left["day"], *right["day"], np.empty(0, dtype=np.int64)]))

    def matrices(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Changes less their mean, zero where there is none; and where there is one."""
        change, there = np.zeros((len(rows), len(days))), np.zeros((len(rows), len(days)))
        for n, (day, value) in enumerate(zip(rows["day"], rows["change"])):
            at = np.searchsorted(days, day)
            change[n, at], there[n, at] = value - np.mean(value), 1
        return change, there

    (x, has_x), (y, has_y) = matrices(left), matrices(right)
    count = has_x @ has_y.T
    sum_x, sum_y, per_day = x @ has_y.T, has_x @ y.T, np.maximum(count, 1)
    square_x, square_y = x**2 @ has_y.T, has_x @ (y**2).T
    spread_x, spread_y = square_x - sum_x**2 / per_day, square_y - sum_y**2 / per_day
    wanted = count >= min_days
    if same:
        wanted &= np.triu(np.ones_like(wanted), 1)
    # Where little is left of the squares, rounding may hide that all returns are equal: these pairs are done one by one.
    close = wanted & ((spread_x <= 1e-6 * square_x) | (spread_y <= 1e-6 * square_y))
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (x @ y.T - sum_x * sum_y / per_day) / np.sqrt(spread_x * spread_y)
    for a, b in zip(*np.nonzero(close)):
        found[a, b] = _correlation(left.iloc[a], right.iloc[b])
    a, b = np.nonzero(wanted & ~np.isnan(found))
    names_a, names_b = left["name"].to_numpy()[a], right["name"].to_numpy()[b]
    swapped = np.array([p.encode() > q.encode() for p, q in zip(names_a, names_b)], dtype=bool)
    return pd.DataFrame({
        "name_1": np.where(swapped, names_b, names_a), "name_2": np.where(swapped, names_a, names_b),
        "days_cnt": count[a, b].astype(np.int64), "correlation": np.clip(found[a, b], -1, 1),
    })


def _correlation(one: pd.Series, other: pd.Series) -> float:
    """Correlation of two series over their common days, NaN if either has equal values only."""
    _, at_one, at_other = np.intersect1d(one["day"], other["day"], return_indices=True)
    x, y = np.asarray(one["change"])[at_one], np.asarray(other["change"])[at_other]
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return float("nan")
    x, y = x - x.mean(), y - y.mean()
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


# Reference SQL (DuckDB) over the view price_bars.
PRICE_CO_MOVEMENT_SQL = """
WITH days AS (
  SELECT name, date, max(close) AS close FROM price_bars WHERE isfinite(close) AND close > 0 GROUP BY ALL
), changes AS (
  SELECT name, date, ln(close / lag(close) OVER (PARTITION BY name ORDER BY date)) AS change FROM days
), returns AS (SELECT * FROM changes WHERE change IS NOT NULL)
SELECT a.name AS name_1, b.name AS name_2, count(*)::BIGINT AS days_cnt, corr(a.change, b.change) AS correlation
FROM returns a JOIN returns b ON a.date = b.date AND a.name < b.name GROUP BY ALL
HAVING count(*) >= 100 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change) ORDER BY name_1, name_2
"""

AVG_CLOSE_PER_COMPANY_SQL = """
SELECT name, avg(close) AS avg_close, count(*)::BIGINT AS days_cnt
FROM price_bars WHERE close IS NOT NULL GROUP BY name ORDER BY avg_close DESC, name
"""

MAX_VOLUME_DAY_SQL = """
SELECT name, date, volume, close FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY volume DESC, date, close) AS rn
  FROM price_bars WHERE volume IS NOT NULL
) WHERE rn = 1 ORDER BY name
"""

QUARTERLY_GROWTH_SQL = """
WITH q AS (
  SELECT name, year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter, avg(close) AS avg_close
  FROM price_bars WHERE close IS NOT NULL GROUP BY 1, 2, 3
), l AS (
  SELECT *, lag(avg_close) OVER (PARTITION BY name ORDER BY year, quarter) AS prev_avg_close FROM q
)
SELECT name, year, quarter, avg_close, prev_avg_close, (avg_close - prev_avg_close) * 100 / prev_avg_close AS growth_pct
FROM l WHERE prev_avg_close IS NOT NULL AND prev_avg_close <> 0 ORDER BY name, year, quarter
"""

TOP5_BY_VOLUME_SQL = """
SELECT name, avg(volume) AS avg_volume, count(*)::BIGINT AS days_cnt
FROM price_bars WHERE volume IS NOT NULL GROUP BY name HAVING count(*) >= 100
ORDER BY avg_volume DESC, name LIMIT 5
"""

VOLATILITY_COMPARISON_SQL = """
SELECT CASE WHEN volatility >= 10.0 THEN 'HIGH' ELSE 'LOW' END AS segment, name, volatility, days_cnt FROM (
  SELECT name, stddev_pop(close) AS volatility, count(*)::BIGINT AS days_cnt
  FROM price_bars WHERE close IS NOT NULL GROUP BY name HAVING count(*) >= 100
) ORDER BY segment, volatility DESC, name
"""

MONTHLY_SUMMARY_WITH_AVG_SQL = """
WITH m AS (
  SELECT name, date_trunc('month', date)::DATE AS month, count(*)::BIGINT AS days_cnt,
         avg(close) AS avg_close, sum(volume)::BIGINT AS total_volume
  FROM price_bars GROUP BY 1, 2
), o AS (SELECT name, avg(close) AS overall_avg_close FROM price_bars GROUP BY name)
SELECT m.name, m.month, m.days_cnt, m.avg_close, m.total_volume, o.overall_avg_close
FROM m JOIN o ON m.name = o.name ORDER BY m.name, m.month
"""

PRICE_ROWS_SQL = "SELECT date, open, high, low, close, volume, name FROM price_bars"

PRICE_DRAWDOWN_SQL = """
WITH days AS (
  SELECT name, date, min(close) AS low, max(close) AS high FROM price_bars WHERE isfinite(close) AND close > 0 GROUP BY ALL
), peaks AS (
  SELECT *, max(high) OVER (PARTITION BY name ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak FROM days
), troughs AS (
  SELECT * FROM peaks WHERE low / peak < 1 QUALIFY row_number() OVER (PARTITION BY name ORDER BY low / peak, date) = 1
)
SELECT t.name, min(d.date) FILTER (d.high = t.peak) AS peak_date, t.peak AS peak_close, t.date AS trough_date, t.low AS trough_close,
       (1 - t.low / t.peak) * 100 AS drawdown_pct, min(d.date) FILTER (d.date > t.date AND d.high >= t.peak) AS recovery_date
FROM troughs t JOIN days d ON d.name = t.name GROUP BY t.name, t.peak, t.date, t.low ORDER BY t.name
"""
