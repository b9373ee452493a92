"""zonelens: location- and time-based incident analytics on Apache Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``zonelens.sources``   - table readers and writers (Parquet, CSV, GeoJSON).
* ``zonelens.functions`` - column expressions: time parsing, name keys, geometry.
* ``zonelens.operators`` - zone assignment, weekly panels, profiles, enrichment,
  dashboard views, insights, data-quality jobs, sketches, models and clusters.
* ``zonelens.streaming`` - Structured Streaming and restartable incremental jobs.
* ``zonelens.plans``     - the named queries and end-to-end jobs over a folder of tables.
"""

__version__ = "0.1.0"
