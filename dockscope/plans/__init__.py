"""Batch jobs over the landed feed, each a function of ``(spark, tables_dir)``."""
