"""fairway: Spark-native cleaning, summarising and auditing of golf tournament results.

The library turns raw per-player tournament results (a wide 37-column export) into
clean, ranked summary tables, and offers the profiling, audit and report queries a
data team uses to investigate them. Every operator is a lazy ``DataFrame -> DataFrame``
function built from Spark SQL expressions; the job functions in ``fairway.plans`` and
``fairway.streaming`` read tables from a folder and return DataFrames.
"""

__version__ = "0.1.0"
