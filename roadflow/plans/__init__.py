"""Runnable jobs and queries that read a directory of raw inputs and return a DataFrame.

Each is called as ``query(spark, data_dir)`` and accepts ``settings`` where applicable. Jobs that
save or publish also accept ``output_dir`` and overwrite their previous outputs there. If it is
omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
