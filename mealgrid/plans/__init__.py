"""Batch jobs.

Every job is called as ``job(spark, data_dir)`` and returns a DataFrame. Dates, layouts and limits are
keyword arguments. A job that writes tables also takes ``output_dir``, which defaults to a new
directory under the session's ``spark.checkpoint.dir``.

The ``steps`` modules expose the intermediate results of the larger jobs, for debugging incorrect
output. The ``.sql`` file named after a job is an independent reference implementation of it.
"""
