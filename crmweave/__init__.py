"""Sync, clean and enrich a CRM mirror with Apache Spark.

Jobs are defined in ``plans`` and ``streaming``. They are composed from ``operators`` (DataFrame
transformations), ``sources`` (readers and writers) and ``functions`` (SQL expressions).
"""

__version__ = "0.1.0"
