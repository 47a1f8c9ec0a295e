"""Whole jobs over a folder of tables, each a function ``(spark, folder)``."""
