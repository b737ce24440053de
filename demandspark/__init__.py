"""demandspark: Spark-native analysis and modelling of hourly demand counts.

The package loads and validates raw hourly readings, profiles them, splits them
reproducibly, encodes features, fits Tweedie GLMs and Tweedie boosted trees, and
explains the fitted models.  Everything runs as DataFrame jobs, so the same code
serves a laptop sample and a cluster-sized table.

Sub-packages:

* ``functions``  column expressions (text, dates, hashing, binning, deviance)
* ``sources``    table readers, CSV delivery parsing, result sinks
* ``operators``  cleaning, splitting, features, profiling, models, explanation
* ``plans``      named jobs: one function of ``(spark, tables_dir)`` per job
* ``streaming``  incremental cleaning, feed ingestion and city totals
"""

__version__ = "0.1.0"
