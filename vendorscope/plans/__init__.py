"""End-to-end jobs.  Each takes ``(spark, data_dir)`` -- a folder holding the
procurement tables as ``<table>.parquet`` -- plus optional parameters, and
returns a DataFrame."""
