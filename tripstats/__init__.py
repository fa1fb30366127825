"""tripstats: batch and streaming analytics for taxi and for-hire trip records on Spark.

The library reads raw monthly trip files of three ride services (yellow cabs, green
cabs and for-hire vehicles), cleans and labels them, loads typed trip tables and
answers reports over those tables and a zone lookup. Every step is a Spark
DataFrame plan, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions``  column expressions: trip labels (season, period, weekday).
* ``operators``  DataFrame -> DataFrame building blocks: cleaning, top-k, zone joins,
  graph iterations.
* ``sources``    readers for the raw tables and writers for the typed tables.
* ``plans``      whole jobs: ingest pipelines, reports, analytics, quality checks,
  models.
* ``streaming``  Structured Streaming jobs over the raw trip feeds.
"""

__version__ = "0.1.0"
