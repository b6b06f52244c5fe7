"""tallyml: profile census-style tables and build binary income classifiers on Spark.

The package is a set of functions over Spark DataFrames:

* ``sources``    - read the census tables, parse raw CSV upload lines, register views and tables.
* ``functions``  - column expressions: padding-aware string tests, half-up rate rounding,
                   income label normalisation and seeded key hashing.
* ``operators``  - reusable DataFrame operators: grouped rate profiles, typed summaries,
                   distributed running totals and exact quantiles, score metrics and curves,
                   category encoding, model training, cross-validated search and explanation.
* ``plans``      - the named jobs over the census tables, each a function of
                   ``(spark, data_dir)`` that returns a DataFrame.
* ``streaming``  - Structured Streaming jobs: CSV line ingest, a live rate profile and
                   live model scoring, all restartable from their checkpoints.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
