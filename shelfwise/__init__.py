"""shelfwise: product recommendation analytics as Spark DataFrame jobs.

The library turns a store's raw review log, product catalog, id dictionaries,
saved factor model and web request log into the tables a recommender web app
serves: a top-rated leaderboard, personal recommendations, similar-product
lists, metadata-enriched feeds, model-quality reports and data-quality checks.

Every function takes the caller's ``SparkSession`` or ``DataFrame`` objects,
changes no session settings and returns a lazy ``DataFrame`` unless it is a
job that writes tables, in which case it says so.

Sub-packages:

* ``sources``   - declared schemas, table readers and writers.
* ``functions`` - column expressions (catalog fields, prices, vectors, hashing).
* ``operators`` - reusable DataFrame operators (dedup, top-k, joins, ids, ALS).
* ``plans``     - the jobs and reports, composed from operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
