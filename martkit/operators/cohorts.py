"""Person register: cohort selection and the two benchmark counts.

Filters are written on bare columns (``date_birth``, ``region``, ``is_marital``) so that they reach the
Parquet scan and prune row groups; the age bands need the calendar year and are applied after the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators._ordering import sort_bounded

# The benchmark cohort: born in January 2000 in four regions (query one) and married in region 80 (query two).
COHORT_BIRTH_RANGE = (dt.date(2000, 1, 1), dt.date(2000, 1, 31))
COHORT_REGIONS = ("20", "25", "43", "59")
MARRIED_REGIONS = ("80",)
BENCHMARK_AS_OF = dt.date(2025, 12, 14)

# Age bands, bounds inclusive: men 20 to 40, women 18 to 30.
MALE_AGES = (20, 40)
FEMALE_AGES = (18, 30)


def _as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def filter_cohort(
    persons: DataFrame,
    born_between: tuple[dt.date | str, dt.date | str] | None = None,
    regions: Sequence[str] | None = None,
    is_marital: int | None = None,
) -> DataFrame:
    """Rows born within the inclusive range, in one of the regions, with the given marital flag.

    An omitted parameter does not filter. All columns are returned unchanged.
    """
    cond: Column = F.lit(True)
    if born_between is not None:
        lo, hi = (_as_date(v) for v in born_between)
        cond = cond & F.col("date_birth").between(F.lit(lo), F.lit(hi))
    if regions is not None:
        cond = cond & F.col("region").isin(list(regions))
    if is_marital is not None:
        cond = cond & (F.col("is_marital") == F.lit(int(is_marital)))
    return persons.where(cond)


def _band_counts(as_of: dt.date | str) -> list[Column]:
    age = F.lit(_as_date(as_of).year) - F.year("date_birth")
    male = (F.col("gender") == 1) & age.between(*MALE_AGES)
    female = (F.col("gender") == 0) & age.between(*FEMALE_AGES)
    return [F.count_if(male).alias("cnt_male"), F.count_if(female).alias("cnt_female")]


def cohort_counts_by_region(
    persons: DataFrame,
    as_of: dt.date | str = BENCHMARK_AS_OF,
    born_between: tuple[dt.date | str, dt.date | str] = COHORT_BIRTH_RANGE,
    regions: Sequence[str] = COHORT_REGIONS,
) -> DataFrame:
    """``(region, cnt_male, cnt_female)`` for the cohort, one row per region that has any row in range."""
    counts = (
        filter_cohort(persons, born_between=born_between, regions=regions)
        .groupBy("region")
        .agg(*_band_counts(as_of))
    )
    return sort_bounded(counts, "region")


def married_cohort_counts(
    persons: DataFrame, as_of: dt.date | str = BENCHMARK_AS_OF, regions: Sequence[str] = MARRIED_REGIONS
) -> DataFrame:
    """``(cnt_male, cnt_female)`` of married persons per region, without the region; no match gives no row."""
    counts = filter_cohort(persons, regions=regions, is_marital=1).groupBy("region").agg(*_band_counts(as_of))
    return sort_bounded(counts, "region").drop("region")


# Reference SQL (DuckDB) over the view person_rows.
COHORT_COUNTS_BY_REGION_SQL = """
SELECT region,
       coalesce(count_if(gender = 1 AND 2025 - year(date_birth) BETWEEN 20 AND 40), 0)::BIGINT AS cnt_male,
       coalesce(count_if(gender = 0 AND 2025 - year(date_birth) BETWEEN 18 AND 30), 0)::BIGINT AS cnt_female
FROM person_rows
WHERE date_birth BETWEEN DATE '2000-01-01' AND DATE '2000-01-31' AND region IN ('20', '25', '43', '59')
GROUP BY region ORDER BY region
"""

MARRIED_COHORT_COUNTS_SQL = """
SELECT cnt_male, cnt_female FROM (
  SELECT region,
         coalesce(count_if(gender = 1 AND 2025 - year(date_birth) BETWEEN 20 AND 40), 0)::BIGINT AS cnt_male,
         coalesce(count_if(gender = 0 AND 2025 - year(date_birth) BETWEEN 18 AND 30), 0)::BIGINT AS cnt_female
  FROM person_rows WHERE is_marital = 1 AND region IN ('80') GROUP BY region ORDER BY region
)
"""

COHORT_FILTER_SQL = """
SELECT * FROM person_rows
WHERE date_birth BETWEEN DATE '2000-01-01' AND DATE '2000-01-31' AND region IN ('20', '25', '43', '59')
"""
