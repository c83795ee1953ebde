"""riskloom: the data work around a tabular credit-default model, as Spark jobs.

Feature tables are built from raw application and bureau records, point-in-time
correct training sets are assembled from them, a small network is trained and
evaluated across partitions, tables and streams are scored, prediction logs are
landed in date-partitioned Parquet, and serving counters are turned into time
series. Everything is expressed with DataFrames, Spark ML stages and Structured
Streaming; Python runs on executors only for the network's matrix products.

Subpackages:
    sources    table schemas, readers, snapshot and log sinks
    functions  column expressions (time, JSON, math)
    operators  reusable DataFrame -> DataFrame operators (as-of join, rollups, ...)
    model      the network: scoring UDF, distributed trainer, saved pipeline model
    plans      the credit-default jobs, one function per job
    streaming  the streaming forms of the log, scoring and feature jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
