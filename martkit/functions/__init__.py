"""Column expressions shared by the jobs. All are built from ``pyspark.sql.functions`` and stay JVM-side."""
from martkit.functions.readable import readable_quantity, readable_size

__all__ = [
    "readable_quantity",
    "readable_size",
]
