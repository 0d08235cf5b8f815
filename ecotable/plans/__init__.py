"""Jobs over the project tables, one module per domain.

Every public job takes ``(spark, data_dir)`` plus keyword parameters and
returns a DataFrame.  Jobs that produce a table also write it (overwrite, so
a rerun gives the same files) under ``output_dir`` or the session's shared
folder, and return the written table.
"""
