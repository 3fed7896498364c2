"""starloom: build and check a work-tracking star schema with Spark.

The package turns flat operational exports (planned staff allocations,
logged time entries, their change feed and raw CSV exports) into a
hash-keyed star schema, audits the inputs and outputs, and runs reports
over them.  Everything is expressed with the DataFrame API so Catalyst
plans it and the work scales out with the cluster.

Layout:

* ``functions``  column expressions: hash keys, strict date parsing, recodes
* ``sources``    readers for the source tables and raw CSV exports
* ``operators``  DataFrame -> DataFrame building blocks (dimensions, fact,
                 dedup, change feeds, validation, sketches, graphs)
* ``plans``      jobs over a folder of source tables, one per report or load
* ``streaming``  Structured Streaming versions of the ingest jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
