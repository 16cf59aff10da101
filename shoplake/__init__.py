"""shoplake: a Spark-native real-time retail warehouse.

The library turns three raw message topics of a retail shop (app behaviour
logs, database change capture and routing-rule changes) plus two lookup
tables into a layered warehouse:

* ``sources``   -- reading topics and lookup tables, writing the warehouse sinks
* ``functions`` -- column expressions shared by the jobs (time labels, JSON
  text handling, score tables, text matching)
* ``operators`` -- DataFrame -> DataFrame building blocks (decoding, facts,
  summaries, dimensions, profiles, moderation)
* ``plans``     -- one function per warehouse output, ``(spark, source_dir)``
* ``streaming`` -- Structured Streaming forms of the jobs

Every operator is a plain DataFrame transformation so Catalyst plans it,
pushes filters and prunes columns; Python runs on executors only for
Unicode normalisation and the probabilistic de-duplication filter.
"""

__all__ = ["session"]
