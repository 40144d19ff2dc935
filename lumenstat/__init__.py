"""lumenstat: product analytics, market analysis and experiment evaluation on Spark.

Every operator is a function from DataFrames (plus column names and
parameters) to a DataFrame. Operators build lazy plans out of built-in Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans partial aggregation; nothing is collected to the driver except small,
bounded metadata.

Subpackages:

* ``sources``   - reading tables (Parquet, CSV with a declared schema) and writing marts.
* ``functions`` - column expressions: label cleaning, calendars, distributions.
* ``operators`` - reusable analytical operators (cleaning, joins, exploration,
  trends, statistics, product metrics, experiments, marts).
* ``plans``     - the analyses themselves, one function of ``(spark, base_path)``
  per job, grouped by subject.
* ``streaming`` - Structured Streaming jobs over the same event tables.
"""

__version__ = "0.1.0"
