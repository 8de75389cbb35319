"""Validated ingestion and faceted analytics of corporate deal records on Spark.

The package is organised as:

* ``sources``   - readers and writers for the delivery feed and the stored deal table
* ``functions`` - column expressions (parsing, text folding, formatting, ranking)
* ``operators`` - DataFrame-to-DataFrame operators: validation, preset selection,
  dashboard metrics, table profiles, sketches and the company graph
* ``plans``     - jobs that read a folder of tables and compose operators, plus the loads
* ``streaming`` - Structured Streaming versions of the ingestion jobs
"""

__all__ = ["schema"]
