"""encore: recommendation analytics over listen logs, written as Spark DataFrame jobs.

The package turns a raw log of listens and a track catalogue into an indexed catalogue,
repeatable training and validation splits, per-user ratings, popularity and
matrix-factorisation recommenders, and ranking metrics (mean average precision and
precision at k). Every operator is a function from DataFrames to DataFrames, so Catalyst
plans the whole job and nothing that grows with the data passes through the driver.

Layout:

* ``encore.sources``   reading tables with declared schemas and writing them safely
* ``encore.functions`` column expressions (canonical ids, damped ratios, seeded hashes)
* ``encore.operators`` the relational building blocks (catalogue, splits, ratings, ...)
* ``encore.plans``     end-to-end jobs, one per question, taking a data folder
* ``encore.streaming`` incremental versions of ingestion, statistics and ratings
"""

__version__ = "0.1.0"
