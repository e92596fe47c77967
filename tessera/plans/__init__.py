"""Ready-made jobs over a folder of parquet tables.

Every job is a function ``(spark, folder) -> DataFrame``; next to each is a
SQL statement of its result (``<JOB>_SQL``) written against the raw tables,
used to check the job with another engine.
"""
