"""Spark jobs for menus, orders and reports in multi-site boxed-meal programmes.

``functions``  column expressions: cell parsers, date rules, message blocks
``sources``    input tables with explicit schemas, and job output tables
``operators``  reusable DataFrame transformations
``models``     forecasts, recommendations and other model outputs
``plans``      batch jobs, each called as ``job(spark, data_dir, ...)``
``streaming``  incremental jobs, called the same way
"""

__version__ = "0.1.0"
