"""Cohort counts at the age bounds, the price marts' tie rules, and the query-log reports."""

from __future__ import annotations

import datetime as dt
import decimal

from martkit.operators import cohorts, counts, logs, prices

PERSON_SCHEMA = "id decimal(20,0), region string, date_birth date, gender smallint, is_marital smallint, dt_create timestamp"


def persons(spark, rows):
    """Made-up register rows: (region, date_birth, gender, is_marital)."""
    stamp = dt.datetime(2025, 12, 14, 19, 5)
    return spark.createDataFrame([(decimal.Decimal(i), r, b, g, m, stamp) for i, (r, b, g, m) in enumerate(rows)], PERSON_SCHEMA)


def test_cohort_age_is_a_difference_of_calendar_years(spark):
    rows = [
        ("20", dt.date(2000, 1, 31), 1, 0),
        ("20", dt.date(2000, 1, 1), 0, 0),
        ("25", dt.date(2000, 1, 15), 0, 1),
        ("25", dt.date(2000, 2, 1), 1, 0),
        ("99", dt.date(2000, 1, 10), 1, 0),
    ]
    got = [tuple(r) for r in cohorts.cohort_counts_by_region(persons(spark, rows), as_of=dt.date(2020, 1, 1)).collect()]
    assert got == [("20", 1, 1), ("25", 0, 1)]
    older = [tuple(r) for r in cohorts.cohort_counts_by_region(persons(spark, rows), as_of=dt.date(2031, 1, 1)).collect()]
    assert older == [("20", 1, 0), ("25", 0, 0)]


def test_married_counts_hide_region_and_give_no_row_without_match(spark):
    rows = [("80", dt.date(1990, 5, 5), 1, 1), ("80", dt.date(2000, 5, 5), 0, 1), ("80", dt.date(2000, 5, 5), 0, 0)]
    got = [tuple(r) for r in cohorts.married_cohort_counts(persons(spark, rows)).collect()]
    assert got == [(1, 1)]
    assert cohorts.married_cohort_counts(persons(spark, rows), regions=("81",)).count() == 0
    assert cohorts.married_cohort_counts(persons(spark, rows)).columns == ["cnt_male", "cnt_female"]


def test_cohort_filter_omitted_parameters_do_not_filter(spark):
    rows = [("20", dt.date(2000, 1, 1), 1, 0), ("30", dt.date(1999, 1, 1), 1, 1), ("30", dt.date(1999, 1, 1), 1, 1)]
    df = persons(spark, rows)
    assert cohorts.filter_cohort(df).count() == 3
    assert cohorts.filter_cohort(df, is_marital=1).count() == 2
    assert cohorts.filter_cohort(df, born_between=("2000-01-01", "2000-01-01"), regions=["20"]).count() == 1


PRICE_SCHEMA = "date date, open double, high double, low double, close double, volume bigint, name string"


def price_rows(spark, rows):
    """Made-up daily bars: (date, close, volume, name)."""
    return spark.createDataFrame([(d, c, c, c, c, v, n) for d, c, v, n in rows], PRICE_SCHEMA)


def test_max_volume_day_prefers_earliest_date_on_ties(spark):
    rows = [
        (dt.date(2014, 1, 2), 10.0, 500, "AAA"),
        (dt.date(2014, 1, 1), None, 500, "AAA"),
        (dt.date(2014, 1, 3), 11.0, None, "AAA"),
        (dt.date(2014, 1, 1), 5.0, 7, "BBB"),
    ]
    got = [tuple(r) for r in prices.max_volume_day(price_rows(spark, rows)).collect()]
    assert got == [("AAA", dt.date(2014, 1, 1), 500, None), ("BBB", dt.date(2014, 1, 1), 7, 5.0)]


def test_quarterly_growth_skips_gaps_and_zero_predecessors(spark):
    rows = [
        (dt.date(2014, 1, 2), 10.0, 1, "AAA"),
        (dt.date(2014, 7, 2), 15.0, 1, "AAA"),
        (dt.date(2014, 10, 2), 0.0, 1, "AAA"),
        (dt.date(2015, 1, 2), 3.0, 1, "AAA"),
    ]
    got = [tuple(r) for r in prices.quarterly_growth(price_rows(spark, rows)).collect()]
    assert got == [("AAA", 2014, 3, 15.0, 10.0, 50.0), ("AAA", 2014, 4, 0.0, 15.0, -100.0)]


def test_volatility_uses_population_deviation(spark):
    rows = [(dt.date(2014, 1, d), c, 1, "AAA") for d, c in ((1, 0.0), (2, 20.0))]
    rows += [(dt.date(2014, 1, d), c, 1, "BBB") for d, c in ((1, 1.0), (2, 3.0))]
    got = [tuple(r) for r in prices.volatility_comparison(price_rows(spark, rows), threshold=10.0, min_days=2).collect()]
    assert got == [("HIGH", "AAA", 10.0, 2), ("LOW", "BBB", 1.0, 2)]


def test_monthly_summary_keeps_months_without_closes(spark):
    rows = [(dt.date(2014, 1, 2), 10.0, 5, "AAA"), (dt.date(2014, 2, 3), None, None, "AAA"), (dt.date(2014, 1, 3), 20.0, 1, "AAA")]
    got = [tuple(r) for r in prices.monthly_summary_with_avg(price_rows(spark, rows)).collect()]
    assert got == [
        ("AAA", dt.date(2014, 1, 1), 2, 15.0, 6, 15.0),
        ("AAA", dt.date(2014, 2, 1), 1, None, None, 15.0),
    ]


def test_top5_needs_enough_days_and_breaks_ties_by_name(spark):
    rows = [(dt.date(2014, 1, d), 1.0, 100, n) for n in ("BBB", "AAA", "CCC") for d in (1, 2)]
    rows += [(dt.date(2014, 1, 1), 1.0, 10**9, "DDD")]
    got = [tuple(r) for r in prices.top5_by_volume(price_rows(spark, rows), min_days=2, k=2).collect()]
    assert got == [("AAA", 100.0, 2), ("BBB", 100.0, 2)]


LOG_SCHEMA = (
    "event_time timestamp, query_id string, type string, query_duration_ms bigint, memory_usage bigint, "
    "read_rows bigint, read_bytes bigint, query string"
)


def log_rows(spark, rows):
    """Made-up query-log rows."""
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_recent_finished_queries_order_and_format(spark):
    t = dt.datetime(2025, 12, 14, 19, 0, 0)
    rows = [
        (t, "b", "QueryFinish", 5, 912, 2, 32768, "SELECT 1"),
        (t, "a", "QueryFinish", 6, 9206, 8192, 0, "SELECT 2"),
        (t, "a", "QueryFinish", 6, 9206, 8192, 0, "SELECT 2"),
        (t + dt.timedelta(seconds=1), "c", "QueryStart", 0, 0, 0, 0, "SELECT 3"),
        (t - dt.timedelta(seconds=1), "d", "ExceptionWhileProcessing", 1, 1, 1, 1, "SELECT 4"),
    ]
    got = [tuple(r) for r in logs.recent_finished_queries(log_rows(spark, rows), k=2).collect()]
    assert got == [(t, 6, "8.99 KiB", "8.19 thousand", "0.00 B", "SELECT 2")] * 2


def test_run_summary_like_patterns_and_missing_labels(spark):
    t = dt.datetime(2025, 12, 14, 19, 0, 0)
    rows = [
        (t, "person_base_q1_1", "QueryFinish", 5, 1000, 10, 2048, "q"),
        (t, "person_base_q1_2", "QueryFinish", 6, 1001, 11, 2048, "q"),
        (t, "person_baseXq1_3", "QueryFinish", 100, 1, 1, 1, "q"),
        (t, "person_base_q1_4", "QueryStart", 0, 0, 0, 0, "q"),
        (t, "person_opt_q2_1", "QueryFinish", 1, 1, 1, 1, "q"),
    ]
    got = {(r.prefix, r.q): tuple(r)[2:] for r in logs.query_run_summary(log_rows(spark, rows)).collect()}
    assert len(got) == 6
    # the underscore in a LIKE pattern matches any one character, so 'person_baseXq1_3' counts too
    assert got[("person_base", "q1")] == (37.0, "667.00 B", "7.00", "1.33 KiB")
    assert got[("person_opt", "q2")] == (1.0, "1.00 B", "1.00", "1.00 B")
    assert got[("person_codec", "q1")] == (None, None, None, None)


def test_copy_and_table_row_counts(spark):
    copies = spark.createDataFrame([("replica_1", 1), ("replica_1", 1), ("replica_2", 1)], "host string, contractid bigint")
    assert [tuple(r) for r in counts.copy_row_counts(copies).collect()] == [("replica_1", 2), ("replica_2", 1)]
    empty = copies.limit(0)
    got = [tuple(r) for r in counts.table_row_counts([("z", copies), ("a", empty)]).collect()]
    assert got == [("z", 3), ("a", 0)]


def test_copy_missing_events_brute_force(spark):
    """Made-up copies: replica_2 lags one event and holds one duplicate fewer."""
    t = dt.datetime(2025, 12, 1)
    events = [(t, 1, 10), (t, 1, 10), (t, 2, 11), (t, 3, 12)]
    rows = [("replica_1",) + e for e in events] + [("replica_2",) + e for e in events[1:3]]
    copies = spark.createDataFrame(rows, "host string, ts timestamp, contractid bigint, userid bigint")
    got = [tuple(r) for r in counts.copy_missing_events(copies).collect()]
    assert got == [("replica_1", 4, 0), ("replica_2", 2, 2)]


def test_copies_stored_apart(spark):
    a = spark.createDataFrame([(1,), (2,)], "k int")
    b = spark.createDataFrame([(1,)], "k int")
    got = [tuple(r) for r in counts.labelled_row_counts({"replica_2": b, "replica_1": a}).collect()]
    assert got == [("replica_1", 2), ("replica_2", 1)]


def test_recent_failed_queries_takes_both_failure_types(spark):
    t = dt.datetime(2025, 12, 14, 19, 0, 0)
    rows = [
        (t, "a", "ExceptionBeforeStart", 0, 0, 0, 0, "SELECT bad"),
        (t + dt.timedelta(seconds=1), "b", "ExceptionWhileProcessing", 3, 1, 1, 1, "SELECT slow"),
        (t + dt.timedelta(seconds=2), "c", "QueryFinish", 1, 1, 1, 1, "SELECT ok"),
    ]
    got = [(r.query_id, r.type) for r in logs.recent_failed_queries(log_rows(spark, rows), k=5).collect()]
    assert got == [("b", "ExceptionWhileProcessing"), ("a", "ExceptionBeforeStart")]
