"""eventide: event-stream and table analytics on Spark.

Operators are plain functions from DataFrame to DataFrame built on Spark SQL
and Structured Streaming. ``eventide.plans`` holds ready-made jobs over the
standard event tables (payments, topic records, page views, ads, sensors,
shapes, people and purchases); each job takes a SparkSession and the folder
that holds the tables.
"""

__version__ = "0.1.0"
