"""starloom: batch ELT and dimensional modelling on Apache Spark.

The library lands whole source databases into a cleaned raw layer, merges
several source systems into shared dimensions with repeatable surrogate keys,
and builds a line-level sales star schema that is checked before it is
published.  Every step is a DataFrame transformation, so Catalyst and AQE plan
the scans, joins and shuffles.

Layout:

* ``starloom.functions`` – column expressions (namespaced keys, date keys,
  date parts, exact line amounts, timestamp parsing, calendars).
* ``starloom.operators`` – DataFrame operators (column cleaning, schema
  enforcement, lookups, surrogate keys, key checks, grouped ranking,
  hierarchies).
* ``starloom.sources`` – readers and writers (parquet folders, SQLite files,
  versioned tables with atomic publish).
* ``starloom.plans`` – the jobs: ingestion, the sales star, reports, data
  quality and customer analytics.
* ``starloom.streaming`` – Structured Streaming variants of the fact load,
  daily revenue and de-duplication.
"""

__version__ = "0.1.0"
