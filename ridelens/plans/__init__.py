"""Named queries: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

They connect the library's transformations and jobs to the tables. Queries that write output use a new
directory under ``spark.checkpoint.dir``; to set the paths yourself, call the job directly.

Queries that can be expressed in plain SQL have a DuckDB reference in ``sql/<module>/<query>.sql``.
"""
