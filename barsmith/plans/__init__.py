"""Jobs: each reads landed tables from a data folder and returns a DataFrame.

A job has the signature ``(spark, data_dir) -> DataFrame``.  Jobs that the
refresh persists (canonical bars, panels, scores, trades) also write their
tables below the shared work folder named by ``spark.checkpoint.dir``.
"""
