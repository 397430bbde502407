"""Borrower profiles, recovery scoring and outreach analytics on Apache Spark.

`dunlin.plans` contains the batch jobs and `dunlin.streaming` the streaming jobs. Both orchestrate
DataFrame transformations from the other packages, which can also be used on their own.
"""

__version__ = "0.1.0"
