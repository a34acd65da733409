"""Runnable jobs over a folder of tables, each ``job(spark, folder) -> DataFrame``."""
