"""Ready-made jobs over the event tables.

Each job is a function ``job(spark, folder, ...) -> DataFrame`` that reads the
tables it needs from ``folder`` (one Parquet file per table) and returns its
result lazily; nothing is collected to the driver.
"""
