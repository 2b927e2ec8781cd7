"""keelson: warehouse loading, keyed event streams and price-series analytics on Spark.

Every operator is a plain function from DataFrames to a DataFrame built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole job. Jobs in
``keelson.plans`` read the landed tables from a folder and call the operators; the
``keelson.streaming`` module runs the same operators as Structured Streaming queries.
"""

__version__ = "0.1.0"
