"""fxmart: exchange-rate and macro-indicator warehouse jobs on Spark.

The package turns landed API documents and raw tables into staged relations,
fact and dimension marts and data-quality reports.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
optimizer sees one logical plan per job.

Layout:

* ``functions``  column expressions: text-to-number and date parsing, JSON access.
* ``sources``    readers and writers: raw tables, landed payloads, transfer CSV.
* ``operators``  relational operators: staging, marts, merges, checks, reports.
* ``plans``      end-to-end jobs that read tables from a folder and write a warehouse.
* ``streaming``  Structured Streaming variants of the two loads.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
