"""End-to-end jobs over the catalogue tables.

Functions named after a job take ``(spark, base)``, where ``base`` is the
folder holding the tables as ``<name>.parquet``, and return a DataFrame.
"""
