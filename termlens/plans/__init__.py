"""Whole jobs over a folder of tables, one function per job taking ``(spark, tables_dir)``."""
