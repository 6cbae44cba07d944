"""martkit: DataFrame jobs for loading raw exports, building reporting marts and keeping Parquet tables in shape.

Every public function takes and returns Spark DataFrames (or writes tables with Spark's writers), so the
work runs on the cluster: scans push filters and columns down to Parquet, aggregations combine map-side,
and nothing is collected to Spark's driver except small metadata such as per-partition file counts.

Subpackages:

* ``functions``  column expressions shared by the jobs (rounding from exact integers, readable sizes,
  list splitting, calendar ages, repeatable hashed random draws);
* ``sources``    readers, writers and generators (text, CSV staging, tables, marts, synthetic rows);
* ``operators``  the marts and reports themselves (catalogue, prices, cohorts, metrics, words, query
  logs, storage and table layout);
* ``streaming``  Structured Streaming ingestion into month-partitioned tables;
* ``plans``      end-to-end jobs that chain the above (catalogue and price refreshes, layout study,
  metrics study, ingestion comparison, word count).
"""

__version__ = "0.1.0"
