"""strata: warehouse modelling and event-data jobs on Apache Spark.

Subpackages:

* ``functions``  column expressions (time parsing, history statistics, ids, JSON)
* ``operators``  ``DataFrame -> DataFrame`` building blocks (cumulative tables,
  type-2 dimensions, graph tables, marts, data checks, click-stream jobs)
* ``sources``    readers and writers (tables, delimited text, layouts, buckets)
* ``streaming``  Structured Streaming sources, windowed counts and sinks
* ``plans``      ready-made jobs that bind the operators to named input tables
"""

__version__ = "0.1.0"
