"""starmart: an e-commerce warehouse and data-quality library on Spark.

The library loads raw marketplace files, cleans them into staging models,
builds a star-schema warehouse (person, product, seller and calendar
dimensions; item, payment and review facts), publishes a flat reporting view
with analytics on top of it, and validates every layer with data-quality
checks that run as Spark jobs.

Subpackages:

* ``functions`` - column expressions (text cleaning, dates, money).
* ``operators`` - reusable DataFrame operators (joins, top-1 per key,
  aggregations, sketches) and the data-quality operators.
* ``sources``   - raw table readers, CSV loaders, table and view sinks.
* ``plans``     - the models (staging, warehouse, reporting), analytics,
  the check catalogue and the end-to-end jobs.
* ``streaming`` - continuous and incremental variants of the jobs.

``starmart.jobs`` has one function per query, ``(spark, raw_dir) ->
DataFrame``; ``python -m starmart`` runs ingest, refresh, check and the daily
job from the command line.
"""

__version__ = "0.1.0"
