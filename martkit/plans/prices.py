"""Price jobs: load the daily price export and build the six price marts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import prices as P
from martkit.plans._tables import read_table, store_and_return, store_marts_together
from martkit.sources.csv import scan_price_csv
from martkit.sources.tables import overwrite_table

# The six stored price marts with their presentation order, as (column, ascending) pairs.
PRICE_MARTS: dict[str, tuple[Callable[[DataFrame], DataFrame], tuple[tuple[str, bool], ...]]] = {
    "avg_close_per_company": (P.avg_close_per_company, (("avg_close", False), ("name", True))),
    "max_volume_day": (P.max_volume_day, (("name", True),)),
    "quarterly_growth": (P.quarterly_growth, (("name", True), ("year", True), ("quarter", True))),
    "top5_by_volume": (P.top5_by_volume, (("avg_volume", False), ("name", True))),
    "volatility_comparison": (P.volatility_comparison, (("segment", True), ("volatility", False), ("name", True))),
    "monthly_summary_with_avg": (P.monthly_summary_with_avg, (("name", True), ("month", True))),
}


def load_price_history(spark: SparkSession, csv_dir: str, target: str) -> DataFrame:
    """Read the price CSV export (header line, fixed schema) and replace the typed table at ``target``."""
    return overwrite_table(scan_price_csv(spark, csv_dir), target)


def refresh_price_marts(spark: SparkSession, csv_dir: str, prices_path: str, database: str, location: str | None = None) -> DataFrame:
    """Reload the price table and rebuild the six price marts in replace mode; report ``(mart, rows_cnt)``."""
    prices = load_price_history(spark, csv_dir, prices_path)
    builds = {name: build for name, (build, _order) in PRICE_MARTS.items()}
    return store_marts_together(builds, prices, database, location, mode="replace")


def _job(spark: SparkSession, tables_dir: str, name: str, database: str | None, mode: str) -> DataFrame:
    build, order = PRICE_MARTS[name]
    return store_and_return(build(read_table(spark, tables_dir, "price_bars")), name, order, database, mode, "price_marts")


def avg_close_per_company_job(spark: SparkSession, tables_dir: str, database: str | None = None, mode: str = "replace") -> DataFrame:
    """Store and return the mean close per company."""
    return _job(spark, tables_dir, "avg_close_per_company", database, mode)


def max_volume_day_job(spark: SparkSession, tables_dir: str, database: str | None = None, mode: str = "replace") -> DataFrame:
    """Store and return each company's highest-volume day."""
    return _job(spark, tables_dir, "max_volume_day", database, mode)


def quarterly_growth_job(spark: SparkSession, tables_dir: str, database: str | None = None, mode: str = "replace") -> DataFrame:
    """Store and return quarter-on-quarter growth of the mean close."""
    return _job(spark, tables_dir, "quarterly_growth", database, mode)


def top5_by_volume_job(spark: SparkSession, tables_dir: str, database: str | None = None, mode: str = "replace") -> DataFrame:
    """Store and return the five companies with the highest mean volume."""
    return _job(spark, tables_dir, "top5_by_volume", database, mode)


def volatility_comparison_job(spark: SparkSession, tables_dir: str, database: str | None = None, mode: str = "replace") -> DataFrame:
    """Store and return the high/low volatility split."""
    return _job(spark, tables_dir, "volatility_comparison", database, mode)


def monthly_summary_with_avg_job(spark: SparkSession, tables_dir: str, database: str | None = None, mode: str = "replace") -> DataFrame:
    """Store and return monthly statistics next to the overall mean close."""
    return _job(spark, tables_dir, "monthly_summary_with_avg", database, mode)


def price_drawdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's deepest fall from an earlier high close, and when the price recovered."""
    return P.price_drawdown(read_table(spark, tables_dir, "price_bars"))


def price_co_movement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the daily returns of each two companies move together."""
    return P.price_co_movement(read_table(spark, tables_dir, "price_bars"))
