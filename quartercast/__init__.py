"""Account-level sales analytics and forecasting on Apache Spark.

``quartercast.plans.jobs`` holds one ``(spark, folder)`` function per job;
``quartercast.operators`` holds the DataFrame operators they are built from.
"""

__version__ = "0.1.0"
