"""Runnable jobs: functions that take ``(spark, data_dir)``, load tables and apply operators.

Jobs that write output also take ``output_dir``. A ``.sql`` file next to a job holds a reference
query in plain DuckDB SQL, which the tests compare with the job's result.
"""
