"""salescope: Spark-native analytics for retail order lines and the monthly series built from them.

Subpackages:

- ``sources``   readers and writers with declared schemas (Parquet, CSV, JSON, raw CSV export lines)
- ``functions`` column expressions (date parsing, month labels, error terms, p-values)
- ``operators`` DataFrame -> DataFrame building blocks (aggregates, windows, tests, models)
- ``plans``     named jobs that bind operators to a folder of tables
- ``streaming`` incremental and streaming maintenance of the monthly aggregates
"""

__version__ = "0.1.0"
