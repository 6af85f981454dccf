"""Streaming jobs. Each takes a session and a data folder, and returns what it has stored so far.

A job reads the files that have landed in its input table, keeps its progress in `out_dir`, and
stops when it has caught up. Calling it again with the same folder goes on where it left off, without
losing or repeating rows. A `Pace` limits the size of its batches or keeps it running.

`sql/<job>.sql` states a job's final result in plain DuckDB SQL where that is possible.
"""
