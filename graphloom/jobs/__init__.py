"""Runnable jobs over a data folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns the job's result as a DataFrame.  Jobs that write
tables (staged intermediates, graph outputs, audit logs) write under a fresh run folder in
the session's shared checkpoint folder and return what they read back.
"""
