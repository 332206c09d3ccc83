"""Built-in jobs. Each takes a SparkSession and the location of the tables, and returns a DataFrame.

Jobs that write output also take a ``target`` folder, which defaults to a new folder in shared storage.

Where a job can be expressed in plain SQL, a reference query follows it as ``<JOB>_SQL``, in DuckDB's dialect. The query
is written for clarity rather than scale, shares no logic with the job, and provides the expected result in tests.
"""
