"""specmart: batch and streaming analytics for vehicle specification tables on Spark.

The package turns landed specification snapshots and raw CSV drops into cleaned,
validated tables, a star schema and ranked reports. Every stage is a function
over Spark DataFrames; the jobs in :mod:`specmart.plans` chain them.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
