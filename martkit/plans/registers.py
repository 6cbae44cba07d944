"""Keeping the person register up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.registers import new_persons
from martkit.sources.live import append_to_live_table, read_live_table


def update_person_register(arrivals: DataFrame, table: str, created: str = "dt_create") -> DataFrame:
    """Append the arriving persons that the live table at ``table`` lacks; returns the whole register.

    New persons are stamped with the time of the update, in whole seconds; what the register holds stays in its
    files as it is. Running the update again with the same arrivals adds nothing, also after a run that failed.
    """
    spark = arrivals.sparkSession
    new = new_persons(arrivals.drop(created), read_live_table(spark, table))
    append_to_live_table(new.withColumn(created, F.date_trunc("second", F.current_timestamp())), table)
    return read_live_table(spark, table)
