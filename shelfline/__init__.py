"""Catalog preparation and publishing on Apache Spark.

Subpackages:

* ``functions`` - column expressions (text, numbers, JSON, time)
* ``sources``   - table readers, CSV/Parquet sinks, shared output locations
* ``operators`` - DataFrame-to-DataFrame operators (cleaning, contract, history...)
* ``publishing``- descriptions, listings and storefront publishing
* ``plans``     - queries over the catalog tables, ``(spark, tables_dir) -> DataFrame``
* ``streaming`` - Structured Streaming jobs for incremental ingest and alerts
"""

__version__ = "0.1.0"
