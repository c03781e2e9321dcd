"""Property-assessment catalog and extract engine on Spark.

Subpackages:

* ``sources``   - table readers, fixed-length extract layouts and record decoding.
* ``functions`` - column expressions (EBCDIC/zoned/packed decoding, NULL-keeping
  predicates, text helpers) that stay inside Spark's generated code.
* ``operators`` - reusable DataFrame operators (latest row per group, ordered
  lists, NULL-safe joins, keyed updates, lookup filters, table census).
* ``plans``     - the catalog, crosswalk, dictionary and extract jobs.
* ``streaming`` - Structured Streaming jobs over the refresh log.
"""

__all__ = ["session", "sinks", "queries"]
