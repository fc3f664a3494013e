"""Job definitions: functions that take ``(spark, data_dir)``, read the input tables and return a DataFrame.

Jobs that write data accept an ``output`` directory, which defaults to a new one under the shared directory.
Each module has a matching ``*_sql`` module with equivalent DuckDB queries, used as the reference in tests.
"""
