"""Whole jobs built from the operators.

Each job of the form ``job(spark, tables_dir, ...)`` reads the tables it
needs from a folder of Parquet tables (``<tables_dir>/<name>.parquet``) and
returns a DataFrame; jobs that write take the output location as a keyword
argument and otherwise write under the session's checkpoint directory.
"""
