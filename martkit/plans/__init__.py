"""End-to-end jobs over a folder of tables (``<folder>/<table>.parquet``).

Each ``*_job(spark, tables_dir, ...)`` function reads the tables it needs from the folder, runs the
operators, stores what the job stores, and returns the result as a DataFrame.
"""
