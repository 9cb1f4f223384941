"""Jobs: compositions of operators that read source tables by path.

Each public job takes ``(spark, source_dir)``, where ``source_dir`` is a folder
of parquet tables (``landed_lines.parquet``, ``silver_current.parquet`` ...),
and returns a DataFrame.  Jobs that must persist tables write them to a fresh
``TableStore`` under the cluster's shared checkpoint folder.
"""
