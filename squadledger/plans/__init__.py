"""Batch jobs, grouped by subject area.

Each job takes a Spark session and the input table directory, and returns a DataFrame. Jobs that
write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each job is defined alongside the DataFrame transformation that implements
it and a ``.sql`` file with an equivalent reference query for the tests.
"""
