"""Jobs over the project tables.

Each query function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame. Each ``run_*`` function is an entry
point that reads an input path and writes its output, as a scheduled job would.
SQL constants beside the functions state the same results in plain SQL over
the tables; the tests run them in DuckDB to check the Spark plans.
"""
