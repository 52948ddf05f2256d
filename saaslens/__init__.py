"""saaslens: subscription product analytics on Apache Spark.

Every analysis is a function from DataFrames to a DataFrame, built from
Spark's own relational operators so Catalyst can prune, push down and
plan the shuffles.  ``saaslens.plans.jobs`` wraps each analysis as a job
over a folder of stored tables; ``saaslens.plans.suite`` runs them all.
"""

__version__ = "0.1.0"
