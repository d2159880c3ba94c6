"""Batch jobs.

A *job* takes ``(spark, source)`` and returns a DataFrame. ``source`` is either the folder of source
tables or a :class:`~percase.sources.tables.Tables`. A job that writes data also takes an ``output``
folder that it owns, which defaults to a new folder under ``spark.checkpoint.dir``.
Business rules are passed as ``config``, a :class:`~percase.config.ReportConfig`.

Functions that take ``tables`` or DataFrames build the query plans shared between jobs.
"""
