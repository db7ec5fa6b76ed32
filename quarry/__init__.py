"""quarry: batch and streaming analytics jobs on Spark DataFrames.

The package is a set of functions from DataFrames to DataFrames, grouped as

* ``quarry.sources``   – readers and writers (delimited text, code pages, catalog tables)
* ``quarry.functions`` – column expressions (keys, tokens, messages, hashes)
* ``quarry.operators`` – reusable relational building blocks (division, sketches, upserts)
* ``quarry.models``    – the listing price regression (Spark ML pipeline)
* ``quarry.plans``     – the named queries, each a function of ``(spark, data_dir)``
* ``quarry.jobs``      – applications that read input locations and publish tables
* ``quarry.streaming`` – Structured Streaming versions of the incremental jobs

Importing has no side effects; the caller owns the SparkSession.
"""

__all__ = ["functions", "operators", "sources", "plans", "jobs", "models", "streaming"]
