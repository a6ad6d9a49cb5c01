"""Ready-made jobs over the trading, host-login, account, person, readings and staff tables.

Every job is a function ``(spark, root) -> DataFrame`` where ``root`` is the folder
that holds the tables as ``<name>.parquet``. Jobs return lazy DataFrames; the
caller decides whether to collect, count or write them.
"""
