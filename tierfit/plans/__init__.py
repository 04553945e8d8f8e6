"""Jobs for the life-expectancy study. Each takes a Spark session and the directory of input tables.

Jobs that write tables also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide independent DuckDB reference queries
for many of the jobs, which the tests compare against.
"""
