"""vitrine: a retail star-schema warehouse and data-quality monitor on Spark.

Layout:

* ``schemas``: declared schemas, keys and constants;
* ``sources``: the extract feed, strict CSV extracts, staging, warehouse storage, reports;
* ``functions``: column expressions (exact percentages, calendar, in-plan guards);
* ``operators``: merges, surrogate-key numbering, constraint reports, histograms, distinct counts;
* ``plans``: the warehouse builders, incremental loads, business queries and quality reports;
* ``streaming``: stream ingest, the warehouse that follows a stream, the live quality monitor;
* ``queries``: one ready-to-run job per report or load, taking (spark, feed folder).
"""
