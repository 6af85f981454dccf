"""Batch jobs. Each takes a Spark session and a data directory, and returns its result as a DataFrame.

Jobs that write output also take `out_dir`, and overwrite only their own tables within it. If it is omitted,
they write to a new directory under `spark.checkpoint.dir`.

Where possible, `sql/<job>.sql` provides a reference query in plain DuckDB SQL. The tests compare
job output against these queries.
"""
