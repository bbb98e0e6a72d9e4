"""Ready-made queries over a folder of tables stored as ``<name>.parquet``.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads whole tables and
composes the operators; reference SQL for checking a query sits beside it.
"""
