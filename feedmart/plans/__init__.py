"""Jobs: compositions of operators over the feed tables.

Every query has an operator that takes DataFrames and a job function
``<query>_job(spark, folder)`` that reads the tables it needs from ``folder``
(``<name>.parquet`` each), runs the operator and returns the result.  Jobs
that publish tables write them under a fresh run folder inside the session's
shared folder (``spark.checkpoint.dir``).
"""
