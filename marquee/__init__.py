"""marquee: a PySpark film and television analytics warehouse.

The package turns raw title and person dumps, enrichment outputs, platform
catalogs and stored web pages into a star schema of eleven dimensions and one
fact table, and ships the incremental enrichment and reporting jobs around it.

Layout:

* ``sources``   readers and writers (TSV/CSV/Parquet, catalog tables, literal tables)
* ``functions`` column expressions that clean text, numbers, dates and places
* ``operators`` generic DataFrame operators: keys, lookups, de-duplication,
  incremental filters, page extraction
* ``plans``     the warehouse jobs: dimensions, fact, star build, reports,
  enrichment and the query entry points
* ``streaming`` Structured Streaming versions of the page jobs
"""

__version__ = "0.1.0"
